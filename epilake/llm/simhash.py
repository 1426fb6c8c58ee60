"""SimHash fingerprints and lookup keys for word windows, using only built-in functions.

Each fingerprint bit is the majority vote of that bit across the window's word hashes. The 63 bit
counters are packed into nine longs of seven 9-bit lanes, so one addition updates seven counters.
Counters are summed once per block of words, and each window sums a few blocks.

Short words are so frequent that they would make unrelated windows look similar. They are therefore
hashed with the next word, except in the narrowest windows, where the passage may have no next word.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.expressions import indices

LANE_BITS, LANES = 9, 7
BITS = LANE_BITS * LANES
_LANE_LOW_BITS_MASK = sum(1 << LANE_BITS * lane for lane in range(LANES))
_COUNTER_FIELDS = [f"votes_{shift}" for shift in range(LANE_BITS)]

# Larger blocks are built by summing pairs of smaller blocks.
_MAX_DIRECT_BLOCK_SIZE = 4

_SHORT_WORD_BYTES = 4


class WindowShape(NamedTuple):
    """A sliding window of ``width`` words that advances by ``stride`` words."""

    width: int
    stride: int

    @property
    def span(self) -> int:
        """The window width in blocks of ``stride`` words."""
        return self.width // self.stride

    @property
    def reach(self) -> int:
        """The passage length, in words, that covers some window's full input at any alignment."""
        return self.width + self.stride if self.stride > 1 else self.width


# Sorted by reach. Widths are unique and small enough not to overflow a lane.
WINDOW_SHAPES = (
    *(WindowShape(width, 1) for width in range(1, 6)),
    WindowShape(6, 2),
    WindowShape(8, 4),
    *(
        WindowShape(blocks * stride, stride)
        for stride in (4, 8, 16, 32, 64)
        for blocks in (3, 4, 5)
    ),
)


def select_shape_index(length: Column) -> Column:
    """Return the ``WINDOW_SHAPES`` index of the widest shape whose reach is at most ``length``."""
    return (
        F.size(
            F.filter(
                F.lit([shape.reach for shape in WINDOW_SHAPES]), lambda n: n <= length
            )
        )
        - 1
    )


def window_fingerprints(df: DataFrame, shapes: Sequence[WindowShape]) -> DataFrame:
    """Return one row per window over ``words``, with ``width``, ``start`` and ``fingerprint``."""
    input_columns = df.columns
    spans = sorted({shape.span for shape in shapes})
    first_block = F.col("first")
    span = F.col("span")
    stride = F.col("stride")
    zero_block = _counter_struct(F.lit(0).cast("long") for _ in _COUNTER_FIELDS)
    df = _build_blocks_by_stride(df, shapes).withColumn(
        "first", F.explode(indices(F.size("blocks")))
    )

    # Windows with the same start are nested, so compute them as a running sum over blocks.
    for size in range(1, spans[-1] + 1):
        df = df.withColumn(
            "block", F.coalesce(F.get("blocks", first_block + (size - 1)), zero_block)
        )
        increments = {name: F.col("block")[name] for name in _COUNTER_FIELDS}
        df = df.withColumns(
            {n: F.col(n) + v if size > 1 else v for n, v in increments.items()}
        )
        if size in spans:
            df = df.withColumn(f"over_{size}", _majority_bits(F.col(f"lift_{size}")))

    # Keep the fingerprint non-nullable. Otherwise a join would recompute it in a null check, and
    # the generated method would be too large for the JVM to compile.
    fingerprint = F.coalesce(
        *(F.when(span == n, F.col(f"over_{n}")) for n in spans), F.lit(0)
    )
    return (
        df.withColumn("span", F.explode("spans"))
        .filter(first_block + span <= F.size("blocks"))
        .withColumns(
            {
                "width": span * stride,
                "start": first_block * stride,
                "fingerprint": fingerprint,
            }
        )
        .select(*input_columns, "width", "start", "fingerprint")
    )


def probe_keys(fingerprint: Column, width: Column, bands: int) -> Column:
    """Split a fingerprint into ``bands`` bit ranges and return one bucket key per band."""
    return F.array(
        *(_bucket_key(fingerprint, width, bits) for bits in _bit_ranges(bands))
    )


def index_keys(fingerprint: Column, width: Column, bands: int, radius: int) -> Column:
    """Return bucket keys such that any fingerprint within the Hamming radius probes at least one.

    Two such fingerprints differ by at most ``radius // bands`` bits in at least one band, so each
    band is indexed with all its variants up to that distance.
    """

    def variant_keys(bits: range) -> Column:
        masks = F.lit(_bit_flip_masks(bits, radius // bands)).cast("array<long>")
        return F.transform(
            masks, lambda mask: _bucket_key(fingerprint.bitwiseXOR(mask), width, bits)
        )

    return F.concat(*map(variant_keys, _bit_ranges(bands)))


def index_key_count(bands: int, radius: int) -> int:
    return sum(
        len(_bit_flip_masks(bits, radius // bands)) for bits in _bit_ranges(bands)
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _build_blocks_by_stride(df: DataFrame, shapes: Sequence[WindowShape]) -> DataFrame:
    """Explode to one row per ``stride``, with counter ``blocks`` and window ``spans`` in blocks."""
    input_columns = df.columns
    strides = sorted({shape.stride for shape in shapes})
    for size in sorted({min(stride, _MAX_DIRECT_BLOCK_SIZE) for stride in strides}):
        df = df.withColumn(f"blocks_{size}", _build_word_blocks(F.col("words"), size))
    while size < strides[-1]:
        df = df.withColumn(
            f"blocks_{2 * size}", _merge_block_pairs(F.col(f"blocks_{size}"))
        )
        size *= 2
    spans = sorted({shape.span for shape in shapes})
    stride_structs = [
        F.struct(
            F.lit(stride).alias("stride"),
            F.lit([shape.span for shape in shapes if shape.stride == stride]).alias(
                "spans"
            ),
            F.col(f"blocks_{stride}").alias("blocks"),
            *(
                F.lit(_majority_bias(span * stride)).alias(f"lift_{span}")
                for span in spans
            ),
        )
        for stride in strides
    ]
    return df.select(*input_columns, F.inline(F.array(*stride_structs)))


def _build_word_blocks(words: Column, size: int) -> Column:
    names = [f"word_{i}" for i in range(size)]

    def hash_word(index: Column) -> Column:
        if size == 1:
            return F.xxhash64(words[index])
        is_short = F.octet_length(words[index]) <= _SHORT_WORD_BYTES
        return F.xxhash64(words[index], F.when(is_short, F.get(words, index + 1)))

    def hash_block_words(start: Column) -> Column:
        return F.struct(
            *(hash_word(start + i).alias(name) for i, name in enumerate(names))
        )

    def count_bits(block: Column) -> Column:
        return _counter_struct(
            reduce(
                add,
                (
                    F.shiftright(block[name], shift).bitwiseAND(_LANE_LOW_BITS_MASK)
                    for name in names
                ),
            )
            for shift in range(LANE_BITS)
        )

    last_start = F.size(words) - size
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(size))
    ).otherwise(F.array())
    return F.transform(F.transform(starts, hash_block_words), count_bits)


def _merge_block_pairs(blocks: Column) -> Column:
    pairs = F.transform(
        indices(F.shiftright(F.size(blocks), 1)),
        lambda i: F.struct(
            blocks[i * 2].alias("left"), blocks[i * 2 + 1].alias("right")
        ),
    )
    return F.transform(
        pairs,
        lambda pair: _counter_struct(
            pair["left"][name] + pair["right"][name] for name in _COUNTER_FIELDS
        ),
    )


def _counter_struct(values: Iterable[Column]) -> Column:
    return F.struct(
        *(
            value.alias(name)
            for name, value in zip(_COUNTER_FIELDS, values, strict=True)
        )
    )


def _majority_bias(width: int) -> int:
    """Return the bias that sets a lane's top bit when its count exceeds half of ``width``."""
    return ((1 << LANE_BITS - 1) - 1 - width // 2) * _LANE_LOW_BITS_MASK


def _majority_bits(bias: Column) -> Column:
    top_bit = LANE_BITS - 1
    bits = [
        F.shiftright(
            (F.col(name) + bias).bitwiseAND(_LANE_LOW_BITS_MASK << top_bit),
            top_bit - shift,
        )
        for shift, name in enumerate(_COUNTER_FIELDS)
    ]
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def _bit_ranges(bands: int) -> list[range]:
    return [
        range(BITS * band // bands, BITS * (band + 1) // bands) for band in range(bands)
    ]


def _bit_flip_masks(bits: range, max_flips: int) -> list[int]:
    return [
        _bit_mask(flipped)
        for count in range(max_flips + 1)
        for flipped in combinations(bits, count)
    ]


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _bucket_key(fingerprint: Column, width: Column, bits: range) -> Column:
    return F.xxhash64(fingerprint.bitwiseAND(_bit_mask(bits)), width, F.lit(bits.start))
