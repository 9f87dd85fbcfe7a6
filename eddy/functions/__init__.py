"""Column expressions used by the operators, all evaluated inside the JVM."""

from eddy.functions.text import (
    comma_tokens,
    decode_utf8,
    drop_line_break_cr,
    field,
    render_tuple,
    split_fields,
    words,
)
from eddy.functions.time import diff_ms, epoch_ms, floor_div, format_utc, shift_ms, time_bucket

__all__ = [
    "comma_tokens",
    "decode_utf8",
    "diff_ms",
    "drop_line_break_cr",
    "epoch_ms",
    "field",
    "floor_div",
    "format_utc",
    "render_tuple",
    "shift_ms",
    "split_fields",
    "time_bucket",
    "words",
]
