"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from quarry.functions.columns import (
    clamp,
    col_of,
    euclidean,
    finite_decimal,
    le_uint,
    hex_byte,
)

__all__ = ["clamp", "col_of", "euclidean", "finite_decimal", "le_uint", "hex_byte"]
