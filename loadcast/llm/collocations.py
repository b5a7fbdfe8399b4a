"""Find the fixed phrases of each language: words that stand together far more often than apart.

Phrases are counted exactly, level by level.  Frequent words get numbers; a phrase of n words is
then the number of its first n - 1 words and that of its last word, packed into one integer of
known width, and only phrases whose parts are frequent are counted at all.  Counts travel in
counting quotient filters: a reversible permutation spreads the packed integers evenly, their top
bits (the quotient) become run lengths and the rest is kept in full, so nothing is lost and an
entry takes a few bytes.  Blocks of text each make a filter, and sorted filters of the same range
merge by adding.  Between steps a block is one row whose places are packed into bytes, since Spark
reads many rows at a time and would need several times the room for arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.packing import distinct_sorted, pack_counts, pack_numbers, unpack_counts, unpack_numbers
from loadcast.llm.text import text_slices
from loadcast.session import scratch_dir

BLOCK_BYTES = 4 << 20
# Odd factors whose products spread over the high bits.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def permute(keys: np.ndarray, width: int, back: bool = False) -> np.ndarray:
    """Shuffle all integers of ``width`` bits among themselves, or undo that."""
    keys, mask, shift = keys.astype(np.uint64), np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    for factor in FACTORS[::-1] if back else FACTORS:
        if back:
            keys ^= keys >> shift
            keys = keys * np.uint64(pow(factor, -1, 1 << width)) & mask
        else:
            keys = keys * np.uint64(factor & int(mask)) & mask
            keys ^= keys >> shift
    return keys


def pack_filter(keys: np.ndarray, counts: np.ndarray, width: int) -> dict[str, bytes | int]:
    """A quotient filter of ascending distinct keys of ``width`` bits and their counts."""
    rest = min(-(-max(width - len(keys).bit_length(), 0) // 8), width // 8)
    runs = np.bincount((keys >> np.uint64(8 * rest)).astype(np.int64), minlength=1 << (width - 8 * rest))
    remainders = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :rest]
    return {"size": len(keys), "runs": pack_counts(runs), "remainders": remainders.tobytes(), "counts": pack_counts(counts)}


def unpack_filter(packed: dict[str, bytes | int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter that :func:`pack_filter` made."""
    size = packed["size"]
    rest = len(packed["remainders"]) // size
    quotients = 1 << (width - 8 * rest)
    bytes_of = np.zeros((size, 8), np.uint8)
    bytes_of[:, :rest] = np.frombuffer(packed["remainders"], np.uint8).reshape(size, rest)
    tops = np.repeat(np.arange(quotients, dtype=np.uint64), unpack_counts(packed["runs"], quotients))
    return bytes_of.view(np.uint64).ravel() | tops << np.uint64(8 * rest), unpack_counts(packed["counts"], size)


def list_words(langs: pa.Array, texts: pa.Array, block: int) -> pa.RecordBatch:
    """A block's distinct words by language with their counts, and its texts as places in that list.

    Places count from 1; 0 stands where no phrase can reach over.
    """
    # A full stop cannot be a word, so it marks the ends of pieces and of texts.
    cut = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n-\r]", " . ")
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(cut, *(pa.scalar(c, cut.type) for c in ". ")))
    langs = langs.dictionary_encode()
    of = np.repeat(langs.indices.to_numpy(), pc.list_value_length(words).to_numpy())
    words = words.flatten().dictionary_encode()
    codes, n = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    real = pc.fill_null(pc.and_(pc.not_equal(words.dictionary, "."), pc.not_equal(words.dictionary, "")), False).to_numpy(zero_copy_only=False)[codes]
    gap = pc.equal(words.dictionary, ".").to_numpy(zero_copy_only=False)[codes]
    keys, places, found = np.unique(of[real] * n + codes[real], return_inverse=True, return_counts=True)
    line = np.zeros(len(codes), np.int32)
    line[real] = places + 1
    one = lambda values: pa.array([0, len(values)], pa.int32())
    columns = [langs.dictionary.take(pa.array(keys // n)).cast(pa.string()),
               words.dictionary.take(pa.array(keys % n)).cast(pa.string()), pa.array(found)]
    return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack_numbers(line[real | gap])]), *(pa.ListArray.from_arrays(one(c), c) for c in columns)], ["block", "line", "langs", "words", "found"])


def pack_phrases(line: np.ndarray, heads: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words with frequent parts start, and their packed integers.

    ``line`` has the number of the word at every place and ``heads`` that of the phrase one word shorter that starts there.
    """
    n = max(len(line) - size + 1, 0)
    last, head, inner = line[size - 1 :], heads[:n], heads[1 : n + 1]
    at = np.flatnonzero((last > 0) & (head > 0) & (inner > 0))
    return at, head[at].astype(np.uint64) << np.uint64(bits) | last[at].astype(np.uint64)


ASKED = "bucket long, block long, size long, runs binary, remainders binary, counts binary"
MERGED = "block long, keys binary, numbers binary, ids array<long>, heads array<long>, lasts array<long>, found array<long>"


def count_phrases(blocks: DataFrame, size: int, bits: int, width: int, range_bits: int, min_count: int, answer: bool) -> DataFrame:
    """Frequent phrases of ``size`` words, one row per range of packed integers.

    With ``answer`` also one row for every block and range: the block's own phrases that are frequent.
    """
    left = width - range_bits

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, line, heads in zip(*(batch.column(c) for c in ("block", "line", "heads"))):
                keys, counts = distinct_sorted(permute(pack_phrases(unpack_numbers(line.as_py()), unpack_numbers(heads.as_py()), size, bits)[1], width))
                ranges = (keys >> np.uint64(left)).astype(np.int64)
                used, starts = np.unique(ranges, return_index=True)
                own = keys & np.uint64((1 << left) - 1)
                filters = [pack_filter(own[a:b], counts[a:b], left) for a, b in zip(starts, [*starts[1:], len(keys)])]
                rows = [{"bucket": int(r), "block": block.as_py(), **f} for r, f in zip(used, filters)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("size", pa.int64()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])

    def merge(asked: pa.Table) -> pa.Table:
        filters = [unpack_filter(row, left) for row in asked.select(["size", "runs", "remainders", "counts"]).to_pylist()]
        keys, at = np.unique(np.concatenate([k for k, _ in filters]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, np.concatenate([c for _, c in filters]))
        bucket = asked["bucket"][0].as_py()
        keys, total = keys[total >= min_count], total[total >= min_count]
        # Numbers of all ranges interleave, so they stay about as small as there are phrases.
        ids = (np.arange(len(keys)) << range_bits) + bucket + 1
        keys |= np.uint64(bucket << left)
        packed = permute(keys, width, back=True)
        heads, lasts = (packed >> np.uint64(bits)).astype(np.int64), (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
        rows = [{"block": None, "keys": None, "numbers": None, "ids": ids, "heads": heads, "lasts": lasts, "found": total}]
        for block, (own, _) in zip(asked["block"].to_pylist() if answer else (), filters):
            mine = np.isin(keys, own | np.uint64(bucket << left), assume_unique=True)
            if mine.any():
                rows.append({"block": block, "keys": pack_numbers(keys[mine]), "numbers": pack_numbers(ids[mine]), "ids": None, "heads": None, "lasts": None, "found": None})
        types = {"block": pa.int64(), "keys": pa.binary(), "numbers": pa.binary(), **dict.fromkeys(("ids", "heads", "lasts", "found"), pa.list_(pa.int64()))}
        return pa.table({c: pa.array([r[c] for r in rows], kind) for c, kind in types.items()})

    return blocks.mapInArrow(ask, ASKED).groupBy("bucket").applyInArrow(merge, MERGED)


BLOCK = "block long, line binary, heads binary"


def _block_row(block: pa.Table, line: np.ndarray, heads: np.ndarray, size: int) -> pa.Table:
    """A block's places that lie in frequent phrases of ``size`` words, with one empty place after each stretch of them."""
    inside = heads > 0
    for i in range(1, size):
        inside[i:] |= heads[:-i] > 0
    kept = inside | np.append(False, inside[:-1])[: len(inside)]
    line, heads = np.where(inside, line, 0)[kept], heads[kept]
    return pa.table({"block": block["block"], "line": pa.array([pack_numbers(line)]), "heads": pa.array([pack_numbers(heads)])})


def number_words(block: pa.Table, answer: pa.Table) -> pa.Table:
    """Put the numbers of frequent words in the places of a block's words."""
    line = unpack_numbers(block["line"][0].as_py())
    numbers = np.zeros(int(line.max(initial=0)) + 1, np.int64)
    if len(answer):
        numbers[answer["at"][0].values.to_numpy() + 1] = answer["id"][0].values.to_numpy()
    return _block_row(block, numbers[line], numbers[line], 1)


def number_phrases(size: int, bits: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that puts the numbers of frequent phrases of ``size`` words where they start in a block."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        line, heads = (unpack_numbers(block[c][0].as_py()) for c in ("line", "heads"))
        at, keys = pack_phrases(line, heads, size, bits)
        new = np.zeros(len(line), np.int64)
        if len(answers):
            known, ids = (np.concatenate([unpack_numbers(x) for x in answers[c].to_pylist()]) for c in ("keys", "numbers"))
            order, keys = np.argsort(known), permute(keys, width).astype(np.int64)
            place = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
            new[at] = np.where(known[place] == keys, ids[place], 0)
        return _block_row(block, line, new, size)

    return run


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def frequent_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of 1 to ``max_words`` words that occurs ``min_count`` times or more in its language.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``size`` (words), ``a`` (occurrences,
    overlapping ones included) and ``n`` (words of the language).  Letters A to Z are lower-cased;
    phrases do not reach over ``. , ; : ! ?`` or line ends.  Rows without a language count as
    ``und``; null and empty texts have no words; repeated rows are each counted.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "phrases")
    text, lang = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, part in enumerate(text_slices(batches, "text", BLOCK_BYTES)):
            yield list_words(part.column("lang"), part.column("text"), first + i)

    listed = "block long, line binary, langs array<string>, words array<string>, found array<long>"
    # Stored, as a block's number must stay the same for all that follows.
    texts = _stored(docs.select(lang.alias("lang"), text.alias("text")).mapInArrow(read, listed), f"{folder}/texts")
    range_bits = int(texts.count()).bit_length()

    entries = texts.select("block", F.posexplode(F.arrays_zip("langs", "words", "found")).alias("at", "entry"))
    entries = entries.select("block", "at", F.col("entry.langs").alias("lang"), F.col("entry.words").alias("phrase"), F.col("entry.found").alias("found"))
    counts = entries.groupBy("lang", "phrase").agg(F.sum("found").alias("a"))
    counts = _stored(counts, f"{folder}/counts")
    part = F.pmod(F.xxhash64("lang", "phrase"), F.lit(1 << range_bits))
    place = F.row_number().over(Window.partitionBy("part").orderBy("lang", "phrase"))
    words = counts.where(F.col("a") >= min_count).withColumn("part", part)
    words = _stored(words.select("lang", "phrase", "a", F.shiftleft(place.cast("long") - 1, range_bits) + F.col("part") + 1).toDF("lang", "phrase", "a", "id"), f"{folder}/1")

    known = entries.select("block", "at", "lang", "phrase").join(words.select("lang", "phrase", "id"), ["lang", "phrase"])
    known = known.groupBy(F.col("block").alias("of")).agg(F.collect_list(F.struct("at", "id")).alias("known")).select("of", "known.at", "known.id")
    blocks = texts.select("block", "line").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(number_words, BLOCK)

    levels, highest = [words], words.agg(F.max("id")).first()[0]
    bits = int(highest or 1).bit_length()
    for size in range(2, max_words + 1) if highest else ():
        width = int(highest).bit_length() + bits
        if width > 63:
            raise ValueError(f"phrases of {size} words need {width} bits: raise min_count")
        blocks, ranges = _stored(blocks, f"{folder}/blocks-{size}"), min(range_bits, width)
        merged = _stored(count_phrases(blocks, size, bits, width, ranges, min_count, size < max_words), f"{folder}/merged-{size}")
        found = merged.where("block IS NULL").select(F.explode(F.arrays_zip("ids", "heads", "lasts", "found")).alias("p"))
        found = found.select(F.col("p.ids").alias("id"), F.col("p.heads").alias("head"), F.col("p.lasts").alias("last"), F.col("p.found").alias("a"))
        heads = levels[-1].select(F.col("id").alias("head"), "lang", F.col("phrase").alias("start"))
        lasts = words.select(F.col("id").alias("last"), F.col("phrase").alias("end"))
        named = found.join(heads, "head").join(lasts, "last").select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "a", "id")
        levels.append(_stored(named, f"{folder}/{size}"))
        highest = levels[-1].agg(F.max("id")).first()[0]
        if not highest:
            break

        answers = merged.where("block IS NOT NULL").select(F.col("block").alias("of"), "keys", "numbers")
        blocks = blocks.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(number_phrases(size, bits, width), BLOCK)
    total = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    phrases = [level.select("lang", "phrase", F.lit(i + 1).alias("size"), "a") for i, level in enumerate(levels)]
    for level in phrases[1:]:
        phrases[0] = phrases[0].union(level)
    return phrases[0].join(total, "lang")


def rank_collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more of each language whose words stick together most.

    ``phrases`` is what :func:`frequent_phrases` returns.  A phrase scores ``2,000,000 * a / (l + r)``,
    rounded down, for the cut into two parts where that is least (of equal ones the first); ``l`` and
    ``r`` are the occurrences of the parts.  A phrase goes if a longer one holds it and occurs at least
    80% as often.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``;
    ties go to the more frequent phrase, then to the first in byte order.
    """
    words, exact = F.split("phrase", " "), lambda c: F.col(c).cast("decimal(20,0)")
    stretch = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    longer = phrases.where("size > 1").withColumn("words", words)
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "n", "k", stretch(F.lit(1), F.col("k")).alias("left"), stretch(F.col("k") + 1, F.col("size")).alias("right"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumns({"x": exact("a") * 2_000_000, "y": exact("l") + exact("r")}).withColumn("score", F.expr("x div y"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    starts = F.explode(F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> struct(i, s))))"))
    inner = longer.where("size > 2").withColumn("at", starts)
    inner = inner.groupBy("lang", stretch(F.col("at.i"), F.col("at.s")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(exact("longer") * 100 < exact("a") * 80, F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
