"""Find secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Known forms are assignments to secret-like names, access keys and long hexadecimal runs. Other long
tokens go through a battery of tests over the alphabet of their inferred encoding. A random token
uses its alphabet evenly (chi-squared), changes between the alphabet's halves as often as chance
would (runs) and has neighbours that don't depend on each other (serial correlation). Tokens that
fail can't be keys. The others are compared with a model of ordinary tokens: words, numbers and
symbols in a row, as in names and paths. The token's likelihood under that model over the one under
even use of its alphabet bounds the chance that an ordinary token looks as random. The
Benjamini-Hochberg rule over these chances of a text's tokens keeps false finds rare.

Everything is built from column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in order: name, pattern, group that must be long enough, and its least length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings by the first pattern that a whole token fits, with their alphabets in order.
ENCODINGS = (
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+=*$", UPPER + "234567"),
    (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    (r"^[A-Za-z0-9_=-]+$", UPPER + LOWER + DIGITS + "-_"),
    (r"^", UPPER + LOWER + DIGITS + "+/"),
)
#: Parts of an ordinary token: words, numbers and symbols. The chance that a part ends after a character, and
#: the number of its kinds (lower-case, capitalized and upper-case words, numbers, symbols).
PART, PART_ENDS, PART_KINDS = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", 0.2, 5
#: How often words have each letter, a to z, in per mille; a tenth of the letters counts as evenly spread, for other languages.
LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 1.5, 7.7, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 9.8, 24, 1.5, 20, 0.7)
#: Log chances of a symbol (one of `+/_=-`), the letters and the digits within their parts.
CHARACTERS = [math.log(1 / 5), *(math.log(0.9 * n / sum(LETTERS) + 0.1 / 26) for n in LETTERS), *[math.log(1 / 10)] * 10]
#: Bound of the tests of randomness, in standard deviations.
MAX_DEVIATION = 3.3
FALSE_DISCOVERIES = 0.01
_CHUNK = 256


def _running_sums(lengths: Column) -> Column:
    """Sum of the lengths up to and including each one, in chunks so that long lists stay cheap."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)

    def chunk(first: Column) -> Column:
        own, before = F.slice(lengths, first, _CHUNK), total(F.slice(lengths, 1, first - 1))
        return F.transform(own, lambda _, i: before + total(F.slice(own, 1, i + 1)))

    starts = F.sequence(F.lit(1), F.size(lengths), F.lit(_CHUNK))
    return F.when(F.size(lengths) > 0, F.flatten(F.transform(starts, chunk))).otherwise(F.array().cast("array<bigint>"))


def _with_matches(docs: DataFrame, name: str, pattern: str, group: int) -> DataFrame:
    """Add array `name` of (start, end, value) of all matches, from left to right, without overlap.

    The text between matches and the matches themselves alternate, so their lengths add up to the
    positions. `value` is the given group.
    """
    regex, found = F.lit(pattern), F.col("text").rlike(pattern)
    docs = docs.withColumns({
        "_all": F.when(found, F.regexp_extract_all("text", regex, F.lit(0))),
        "_gaps": F.when(found, F.transform(F.split("text", pattern, -1), lambda s: F.char_length(s).cast("long"))),
        "_values": F.when(found, F.regexp_extract_all("text", regex, F.lit(group))),
    })
    sizes = F.transform("_all", lambda s: F.char_length(s).cast("long"))
    steps = F.zip_with(F.slice("_gaps", 1, F.size("_all")), sizes, lambda gap, size: gap + size)
    docs = docs.withColumn("_ends", F.when(F.col("_all").isNotNull(), _running_sums(steps)))
    spans = F.transform(F.arrays_zip("_ends", "_all", "_values"), lambda s: F.struct(
        (s["_ends"] - F.char_length(s["_all"])).alias("start"), s["_ends"].alias("end"), s["_values"].alias("value")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return docs.withColumn(name, F.coalesce(spans, empty)).drop("_all", "_gaps", "_values", "_ends")


def _chance_of_word(token: Column) -> Column:
    """Bound of the chance that an ordinary token looks as random as `token`; null for tokens that fail a randomness test."""
    token = F.rtrim(token, F.lit("="))
    n = F.char_length(token).cast("double")
    alphabet = F.lit(None).cast("string")
    bits = F.lit(None).cast("string")
    for pattern, letters in reversed(ENCODINGS):
        half = len(letters) // 2
        halves = F.translate(token, letters + "=", "0" * half + "1" * (len(letters) - half))
        bits = F.when(token.rlike(pattern), halves).otherwise(bits)
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    size = F.char_length(alphabet)
    letters = F.split(token, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda a, c: a + F.pow(n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    chi = size / n * squares - n
    # The cube root of a chi-squared variable is close to normal, also in its tail.
    spread = 2 / (9 * (size - 1))
    uneven = (F.cbrt(chi / (size - 1)) - 1 + spread) / F.sqrt(spread)

    ones = F.char_length(F.replace(bits, F.lit("0"), F.lit(""))).cast("double")
    zeros = F.char_length(bits) - ones
    runs = F.char_length(F.regexp_replace(bits, "0+|1+", "x"))
    both = ones + zeros
    mean_runs = 2 * ones * zeros / both + 1
    runs_off = (runs - mean_runs) / F.sqrt((mean_runs - 1) * (mean_runs - 2) / (both - 1))

    places = F.transform(letters, lambda c: F.position(c, alphabet).cast("double"))
    mean = F.aggregate(places, F.lit(0.0), lambda a, x: a + x) / n
    moved = F.transform(places, lambda x: x - mean)
    power = F.aggregate(moved, F.lit(0.0), lambda a, x: a + x * x)
    lagged = F.aggregate(F.zip_with(moved, F.slice(moved, 2, F.size(moved)), lambda x, y: x * F.coalesce(y, F.lit(0.0))),
                         F.lit(0.0), lambda a, x: a + x)
    serial_off = lagged / power * F.sqrt(n)

    parts = F.char_length(F.regexp_replace(token, PART, "x"))
    characters = F.aggregate(F.split(F.lower(token), ""), F.lit(0.0), lambda a, c: a + F.element_at(
        F.lit(CHARACTERS), F.position(c, F.lit(LOWER + DIGITS)) + 1))
    word = characters + (n - parts) * math.log(1 - PART_ENDS) + (parts - 1) * math.log(PART_ENDS) - parts * math.log(PART_KINDS)

    random = (n > 2) & (ones > 0) & (zeros > 0) & (uneven <= MAX_DEVIATION) & (F.abs(runs_off) <= MAX_DEVIATION) & (
        F.abs(serial_off) <= MAX_DEVIATION)
    return F.when(random, F.exp(F.least(word + n * F.log(size), F.lit(0.0))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row of `docs` (doc_id, text).

    Both are arrays of (start, rank, kind, end) in order of start and rank, in code points, with the
    end exclusive. `base` has the known forms and `spans` also the random tokens that overlap none of
    them. Null counts as an empty text, and empty texts have empty arrays.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    for name, pattern, group, _ in FORMS:
        rows = _with_matches(rows, name, pattern, group)
    rows = _with_matches(rows, RANDOM, TOKEN, 0).drop("text")

    def ranked(name: str, rank: int, least: int) -> Column:
        return F.transform(F.filter(name, lambda s: F.char_length(s["value"]) >= least), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), s["end"].alias("end")))

    known = F.array_sort(F.concat(*(ranked(name, rank, least) for rank, (name, _, _, least) in enumerate(FORMS))))
    rows = rows.select("doc_id", RANDOM, known.alias("base"))
    other = F.filter(RANDOM, lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    judged = F.transform("_tokens", lambda t: F.struct(
        _chance_of_word(t["value"]).alias("chance"), t["start"].alias("start"), t["end"].alias("end")))
    rows = rows.withColumn("_tokens", other).withColumn("_tokens", judged).withColumn(
        "_tokens", F.array_sort(F.filter("_tokens", lambda t: t["chance"].isNotNull())))
    passing = F.filter(F.transform("_tokens", lambda t, i: F.when(
        t["chance"] <= FALSE_DISCOVERIES * (i + 1) / F.size("_tokens"), i + 1)), lambda i: i.isNotNull())
    rows = rows.withColumn("_most", F.coalesce(F.array_max(passing), F.lit(0)))
    added = F.transform(F.slice("_tokens", 1, F.col("_most")), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), F.lit(RANDOM).alias("kind"), t["end"].alias("end")))
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
