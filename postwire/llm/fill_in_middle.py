"""Documents rearranged so that a model learns to fill gaps from both sides.

A text is cut twice between code points, and the part between the cuts moves to the
end, behind markers. The cuts are counts of code points; their bytes are found eight
at a time. All texts of a batch lie behind one another as UTF-8 in 64-bit words. In
each word, arithmetic marks the bytes that end a code point; running totals of the
marks lead to the word of a cut, and a second sum inside that word to its byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The lowest and the highest bit of each byte of a word.
LOW, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class CodePoints:
    """Finds code points by number in UTF-8 bytes."""

    def __init__(self, utf8: np.ndarray):
        words = np.zeros(utf8.size // 8 + 2, "<u8")
        words.view(np.uint8)[: utf8.size] = utf8
        # all bytes but 10xxxxxx begin a code point, so the byte before them ends one
        begins = (~(words >> np.uint64(7)) | words >> np.uint64(6)) & LOW
        self.ends = begins[:-1] >> np.uint64(8) | begins[1:] << np.uint64(56)
        self.until = np.append(0, np.cumsum(np.bitwise_count(self.ends), dtype=np.int64))

    def before(self, byte: np.ndarray) -> np.ndarray:
        """How many code points end before each of the given bytes."""
        word, inside = byte >> 3, (byte & 7).astype(np.uint64)
        lower = (np.uint64(1) << np.uint64(8) * inside) - np.uint64(1)
        return self.until[word] + np.bitwise_count(self.ends[word] & lower)

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The byte behind each code point, numbered from 1; 0 for number 0."""
        word = np.maximum(np.searchsorted(self.until, number) - 1, 0)
        left = (number - self.until[word]).astype(np.uint64)
        sums = self.ends[word] * LOW  # each byte: the marks up to it
        reached = ((sums | HIGH) - left * LOW) & HIGH
        return np.where(number > 0, 8 * word + 9 - np.bitwise_count(reached), 0)


CUT = StructType([StructField(c, LongType()) for c in ("n", "first", "last", "first_byte", "last_byte")])


@F.arrow_udf(CUT)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Length of each text, and its two cuts in code points and in bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    utf8 = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    starts = bounds[:-1] - bounds[0]
    points = CodePoints(utf8)
    before = points.before(bounds - bounds[0])
    n = np.diff(before)
    places = np.sort([x.to_numpy() % (n + 1) for x in (one, other)], axis=0)
    in_bytes = [np.where(p > 0, points.end_of(before[:-1] + p) - starts, 0) for p in places]
    return pa.StructArray.from_arrays([pa.array(x) for x in (n, *places, *in_bytes)], CUT.names)


def fill_in_middle(docs: DataFrame, moved: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, in place of columns of these names.

    Of 100 texts about ``moved`` are rearranged: as ``psm`` (prefix, suffix, middle),
    or, ``suffix_first`` of 100, as ``spm`` (suffix, prefix, middle). The others stay
    ``plain``, as do empty texts and those that hold a marker; their two counts are
    null. ``n`` is the text's length in code points. Form and cuts depend on ``seed``
    and ``doc_id`` alone, so rows of one id are treated alike. A null text is empty,
    and a null ``doc_id`` counts as an empty one.
    """
    given = docs.drop("n", "form", "prefix_chars", "middle_chars", "output").columns
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    one, other, stays, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    plain = (text == "") | marked | (stays % 100 >= moved)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.select(F.struct(*given).alias("row"), text.cast("binary").alias("utf8"), form.alias("form"), _cuts(text, one, other).alias("cut"))
    first, last = F.col("cut.first_byte").cast("int"), F.col("cut.last_byte").cast("int")
    prefix = F.substring("utf8", F.lit(1), first)
    middle = F.substring("utf8", first + 1, last - first)
    suffix = F.substring("utf8", last + 1, F.octet_length("utf8") - last)
    p, s, m = (F.lit(marker).cast("binary") for marker in (PREFIX, SUFFIX, MIDDLE))
    output = F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)).when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle))
    rearranged = F.col("form") != "plain"
    return cut.select(
        "row.*",
        F.col("cut.n").alias("n"),
        "form",
        F.when(rearranged, F.col("cut.first")).alias("prefix_chars"),
        F.when(rearranged, F.col("cut.last") - F.col("cut.first")).alias("middle_chars"),
        F.coalesce(output, "utf8").cast("string").alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    body, middle = F.substring_index(output, MIDDLE, 1), F.substring(output, F.instr(output, MIDDLE) + len(MIDDLE), F.length(output))

    def between(first: str, second: str) -> tuple[Column, Column]:
        rest = F.substring(body, F.lit(len(first) + 1), F.length(body))
        return F.substring_index(rest, second, 1), F.substring(rest, F.instr(rest, second) + len(second), F.length(rest))

    prefix, suffix = between(PREFIX, SUFFIX)
    late_suffix, late_prefix = between(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)
