"""Near-duplicate documents by SimHash fingerprints, searched with a Golay code.

Two fingerprints of 64 bits are linked if at most 4 bits differ.  They are cut
into five blocks, so a linked pair agrees on at least one whole block.  The bits
outside that block hold two segments of 23 bits, and one of the two has at most
2 differing bits.  The perfect Golay code turns such a segment into a few keys:
the numbers of all codewords within 4 bits of it.  Segments that differ in at
most 2 bits have a common neighbour 1 bit away from both; the codeword within 3
bits of that neighbour is in both lists.  A join on (block, segment, codeword)
therefore meets every linked pair, and a bit count settles which pairs are real.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.texts import documents, find_words, map_texts, stored

#: Words in a shingle, seed of the shingle hash, and the largest number of differing bits of a link.
SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4

SEGMENT_BITS = 23
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
#: Widths of the blocks of which one must agree; one more than MAX_BITS.
BLOCKS = (13, 13, 13, 13, 12)
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the word shingles of ``text``, repeats included; 0 if it has no words.

    A text of fewer words than a shingle is one shingle.
    """
    words = [word.encode() for word in find_words(text.translate(ASCII_LOWER))]
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(word) + 1 for word in words])])
    count = max(1, len(words) - shingle_words + 1)
    ends = starts[len(words) - count + 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), ends.tolist(), strict=True)]
    octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65536):  # bits of a very long text are counted in parts
        ones += np.unpackbits(octets[start : start + 65536], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


@lru_cache(maxsize=1)
def golay_neighbours() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 11-bit syndrome: codewords near the segments that have it.

    Returns the error patterns of weight up to 4, ordered by syndrome, and where
    the patterns of each syndrome begin and how many there are.  A segment xor
    one of the patterns of its syndrome is a codeword within 4 bits.
    """
    one = np.array([1 << i for i in range(SEGMENT_BITS)], np.int64)
    patterns = [np.zeros(1, np.int64), one]
    for _ in range(3):  # one more bit above the highest of each pattern
        patterns.append(np.concatenate([patterns[-1][patterns[-1] < bit] | bit for bit in one.tolist()]))
    errors = np.concatenate(patterns)
    syndromes = golay_syndrome(errors)
    order = np.argsort(syndromes, kind="stable")
    counts = np.bincount(syndromes, minlength=1 << 11)
    return errors[order], np.concatenate([[0], np.cumsum(counts)[:-1]]), counts


def golay_syndrome(segments: np.ndarray) -> np.ndarray:
    """Remainder by the generator polynomial; zero for codewords."""
    left = segments.astype(np.int64)
    for bit in range(SEGMENT_BITS - 1, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY_GENERATOR << (bit - 11)), left)
    return left


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``prints`` and their search keys: block and segment number, block bits, codeword number."""
    errors, begins, counts = golay_neighbours()
    rows, keys, low = [], [], 0
    prints = prints.astype(np.uint64)
    for number, width in enumerate(BLOCKS):
        block = (prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        below = prints & np.uint64((1 << low) - 1)
        above = prints >> np.uint64(low + width) << np.uint64(low) if low + width < 64 else np.uint64(0)
        rest = below | above
        for part in range(2):
            segment = (rest >> np.uint64(part * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)
            syndrome = golay_syndrome(segment)
            many = counts[syndrome]
            row = np.repeat(np.arange(len(prints)), many)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            codeword = segment[row] ^ errors[begins[syndrome[row]] + nth]
            rows.append(row)
            keys.append(((number * 2 + part) << 13 | block[row]) << 12 | codeword >> 11)  # the high 12 bits tell codewords apart
        low += width
    return np.concatenate(rows), np.concatenate(keys)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (64 bits in a long) of every row; null and wordless texts give 0."""

    def compute(texts: list[str]) -> tuple[list]:
        prints = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return (prints.view(np.int64).tolist(),)

    return map_texts(docs, compute, "print long")


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values in column ``print`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the search finds pairs of up to {MAX_BITS} differing bits")

    def expand(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                values = batch.column(0).slice(start, 4096).to_numpy(zero_copy_only=False)
                rows, keys = search_keys(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "print"])

    keyed = prints.select("print").distinct().mapInArrow(expand, "key long, print long")
    low, agree = 0, F.lit(False)
    apart = F.col("x.print").bitwiseXOR(F.col("y.print"))
    for number, width in reversed(list(enumerate(BLOCKS))):  # a pair counts under the first block that agrees
        low = sum(BLOCKS[:number])
        mask = ((1 << width) - 1) << low
        same = apart.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)) == 0
        agree = F.when(same, F.shiftright("x.key", 26) == number).otherwise(agree)
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.print") < F.col("y.print")) & (F.bit_count(apart) <= max_bits)
    pairs = keyed.alias("x").join(keyed.alias("y").hint("merge"), near & agree)
    return pairs.select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` (the smallest ``doc_id`` reachable over links) of every row.

    Equal fingerprints are linked through one representative, so copies are
    never paired with each other.  Texts without words share fingerprint 0.  A
    null ``doc_id`` never names a component unless all its members are null.
    All joins merge, so no table that grows with the corpus passes through the driver.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = connected_components(linked_fingerprints(prints, max_bits), "a", "b")
    grouped = first.join(found.withColumnRenamed("node", "print").hint("merge"), "print", "left")
    grouped = grouped.select("print", "first", F.coalesce("component", "print").alias("component"))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    names = grouped.join(named.hint("merge"), "component").select("print", "component_id")
    return prints.join(names.hint("merge"), "print").select("doc_id", "print", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, less those near-duplicates that have a smaller ``doc_id`` in their component.

    Of repeated rows with one ``doc_id`` one stays.  Rows without ``doc_id``
    can't be told to go, so all their different texts stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    later = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "later")
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    nth = F.row_number().over(Window.partitionBy("doc_id", unnamed).orderBy(F.xxhash64("text")))
    rows = docs.join(later.hint("merge"), "doc_id", "left_anti").select(F.struct("*").alias("row"), nth.alias("nth"))
    return rows.where("nth = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, sf_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
