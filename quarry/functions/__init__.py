"""Column expressions shared by the operators.  All run inside the JVM."""

from quarry.functions.numbers import (decimal_text, lenient_bigint, lenient_int,
                                      not_nan, present_number)

__all__ = ["decimal_text", "lenient_bigint", "lenient_int", "not_nan", "present_number",
           
           ]
