"""CRC-32 of a key's decimal text written in DuckDB SQL, for the check queries.

Builds the standard 256-entry CRC-32 table (reflected polynomial 0xEDB88320 =
3988292384) with a recursive CTE and folds the key's character codes through it."""

# Common table expression yielding one row ``crc_table(t)``: the 256 table entries.
CRC32_TABLE_CTE = """crc_steps(i, c, k) AS (
  SELECT i, i::UBIGINT, 0 FROM range(256) t(i)
  UNION ALL
  SELECT i, CASE WHEN c & 1 = 1 THEN xor(c >> 1, 3988292384::UBIGINT) ELSE c >> 1 END, k + 1
  FROM crc_steps WHERE k < 8
), crc_table AS (SELECT list(c ORDER BY i) AS t FROM crc_steps WHERE k = 8)"""


def crc32_expr(text_sql: str) -> str:
    """DuckDB expression for CRC-32 of an ASCII text expression; needs ``crc_table`` in scope."""
    return (
        "xor(list_reduce(list_prepend(4294967295::UBIGINT, list_transform(string_split("
        f"{text_sql}, ''), lambda ch: ascii(ch)::UBIGINT)), lambda a, x: xor(t[(xor(a, x) & 255)::BIGINT + 1], "
        "a >> 8)), 4294967295::UBIGINT)"
    )
