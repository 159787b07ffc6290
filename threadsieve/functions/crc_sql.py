"""CRC-32 written as a DuckDB SQL expression, for expected-result queries on engines without a crc32 function.

The expression folds the UTF-8 bytes of a string with the reflected zip
polynomial 0xEDB88320, eight shift-and-xor steps per byte.
"""

POLY = 0xEDB88320
MASK = 0xFFFFFFFF


def _eight_steps(var: str) -> str:
    expr = var
    for _ in range(8):
        expr = f"xor(({expr}) >> 1, {POLY} & (-(({expr}) & 1)))"
    return expr


def crc32_sql(column: str) -> str:
    """SQL for the unsigned CRC-32 of ``column`` (NULL stays NULL, '' gives 0)."""
    step = _eight_steps("xor(c, b)")
    hexed = f"hex(encode({column}))"
    byte_list = f"list_transform(range(length({hexed}) // 2), lambda i: ('0x' || substr({hexed}, 2 * i + 1, 2))::BIGINT)"
    folded = f"list_reduce({byte_list}, lambda c, b: {step}, {MASK}::BIGINT)"
    return f"(CASE WHEN {column} IS NULL THEN NULL ELSE xor({folded}, {MASK}) END)::BIGINT"
