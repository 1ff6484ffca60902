"""Bitsets stored in a single 64-bit word, which can be aggregated with ``bit_or``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def bit_mask(index: Column) -> Column:
    """Return a mask with only bit ``index`` (modulo the word size) set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(index, F.lit(WORD_SIZE)).cast("int")
    )


def has_bit(bitset: Column, index: Column) -> Column:
    return bitset.bitwiseAND(bit_mask(index)) != 0
