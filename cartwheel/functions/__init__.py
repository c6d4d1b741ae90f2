"""Column expressions shared by the operators: key hashes, text cleaning, codes and bins."""

from cartwheel.functions.binning import equal_width_bin
from cartwheel.functions.codes import canonical_category, normalized_payment, zero_pad
from cartwheel.functions.keyhash import key_uniform
from cartwheel.functions.text import after_last_digit, after_last_dot, strip_marks, segment_label

__all__ = [
    "after_last_digit",
    "after_last_dot",
    "canonical_category",
    "equal_width_bin",
    "key_uniform",
    "normalized_payment",
    "segment_label",
    "strip_marks",
    "zero_pad",
]
