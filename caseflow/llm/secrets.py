"""Finding secrets in texts, with SQL functions only.

Three patterns find what announces itself: assignments to names such as
``password``, access keys and long hexadecimal strings. A battery of randomness
tests adds strings that nothing announces. Candidates are long runs that mix
letters and digits. The characters of a run tell its encoding, and under the
assumption that a generator drew them evenly from that alphabet four tests give
a p-value: chi-squared for even use of the alphabet, by single characters and by
groups of them (digits, letters common in words, other letters), the runs test for
its upper and lower half, and the correlation of neighbouring characters.

p-values of random strings spread evenly from 0 to 1; those of names and other
ordinary strings crowd near 0. A string counts as random from a limit that keeps
ordinary ones to a small share of those reported. The upper half of the p-values tells
how many random strings there are; what exceeds their even share above a limit is
ordinary. Each encoding and length class has its own limit, since short strings are
harder to tell apart. Strings of fewer than ``MIN_BITS`` bits are never reported.

Defined cases: NULL is an empty text and holds nothing; equal texts get equal
spans; spans are code-point offsets, end exclusive; those of one kind never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

MIN_BITS = 80
#: Wanted share of ordinary strings among those reported as random.
FALSE_ALARMS = 0.05
#: Limits tried for the p-value, from the loosest to the one that defines the upper half.
LIMITS = tuple(i / 20 for i in range(1, 11))

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The letters that make up four fifths of ordinary English text.
COMMON = "etaoinshrdlu"
LETTER_GROUPS = (DIGITS, *(f(x) for f in (str.lower, str.upper) for x in (COMMON, "".join(sorted(set(LOWER) - set(COMMON))))))
#: Encodings with the characters they use, the narrowest first.
ENCODINGS = {"hex": DIGITS + "abcdef", "upper hex": DIGITS + "ABCDEF", "base32": UPPER + "234567", "lower base36": DIGITS + LOWER,
             "upper base36": DIGITS + UPPER, "base62": DIGITS + UPPER + LOWER, "base64": UPPER + LOWER + DIGITS + "+/-_="}

PLACEHOLDER = "[secret]"


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: start, end, match."""
    steps = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def step(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(x["match"].isNull(), seen["found"]).otherwise(F.concat(seen["found"], F.array(span))).alias("found"))
    return F.when(text.rlike(pattern), F.reduce(steps, start, step, lambda seen: seen["found"])).otherwise(start["found"])


def announced_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and then kind."""
    def of(kind: int, pattern: str, long_enough: object) -> Column:
        return F.transform(F.filter(located(text, pattern), long_enough),
                           lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))
    return F.array_sort(F.concat(
        of(0, ASSIGN, lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 2)) >= 6),
        of(1, ACCESS, lambda x: F.length(x["match"]) >= 20),
        # a shorter run can't be a match of this kind, and runs of this length are rare
        of(2, HEX.replace("+", "{24,}"), lambda x: x["match"].isNotNull())))


def _tail(z: Column) -> Column:
    """Share of a normal distribution above z."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def randomness(runs: DataFrame) -> DataFrame:
    """Add encoding, length class and the battery's p-value to rows with a string ``match``."""
    encoding, alphabet = F.lit("base64"), F.lit(ENCODINGS["base64"])
    for name, characters in reversed(ENCODINGS.items()):
        fits = F.translate("match", characters, "") == ""
        encoding, alphabet = F.when(fits, name).otherwise(encoding), F.when(fits, characters).otherwise(alphabet)
    n, k = F.col("n"), F.col("k")
    values = runs.withColumns({"encoding": encoding, "alphabet": alphabet, "n": F.length("match").cast("double")}).withColumns({
        "k": F.length("alphabet").cast("double"),
        "codes": F.transform(F.split("match", ""), lambda c: F.position(c, F.col("alphabet")).cast("double")),
        "squares": F.reduce(F.array_distinct(F.split("match", "")), F.lit(0.0),
                            lambda total, c: total + F.pow(n - F.length(F.replace(F.col("match"), c, F.lit(""))), F.lit(2)))})
    mean = F.reduce("codes", F.lit(0.0), lambda a, x: a + x) / n
    centred = values.withColumn("mean", mean).withColumn("centred", F.transform("codes", lambda x: x - F.col("mean")))
    half = F.array_join(F.transform("codes", lambda x: F.when(x > k / 2, "1").otherwise("0")), "")
    changes = sum((n - F.length(F.replace(F.col("half"), F.lit(pair), F.lit("")))) / 2 for pair in ("01", "10"))
    upper = n - F.length(F.replace(F.col("half"), F.lit("1"), F.lit("")))
    counted = centred.withColumn("half", half).withColumns({
        "expected": 2 * upper * (n - upper) / n + 1, "seen": changes + 1,
        "varies": F.reduce("centred", F.lit(0.0), lambda a, x: a + x * x),
        "follows": F.reduce(F.zip_with("centred", F.slice("centred", F.lit(2), F.size("centred")), lambda a, b: a * F.coalesce(b, F.lit(0.0))),
                            F.lit(0.0), lambda a, x: a + x)})

    def uneven(chi: Column, free: Column) -> Column:
        spread = 2 / (9 * free)
        return (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)

    def among(c: str, group: str) -> Column:
        return F.length(c) - F.length(F.translate(c, group, ""))
    shares = [among("alphabet", group) / k for group in LETTER_GROUPS]
    grouped = sum(F.when(share > 0, F.pow(among("match", group) - n * share, F.lit(2)) / (n * share)).otherwise(0.0)
                  for group, share in zip(LETTER_GROUPS, shares, strict=True))
    groups = sum((share > 0).cast("double") for share in shares)
    run_spread = (F.col("expected") - 1) * (F.col("expected") - 2) / (n - 1)
    run_z = F.when(run_spread > 0, F.abs(F.col("seen") - F.col("expected")) / F.sqrt(F.greatest(run_spread, F.lit(1e-9)))).otherwise(10.0)
    serial_z = F.when(F.col("varies") > 0, F.abs(F.col("follows")) / F.greatest(F.col("varies"), F.lit(1e-9)) * F.sqrt(n)).otherwise(10.0)
    least = F.least(_tail(uneven(k / n * F.col("squares") - n, k - 1)), _tail(uneven(grouped, groups - 1)), 2 * _tail(run_z), 2 * _tail(serial_z))
    p = 1 - F.pow(1 - F.least(F.lit(1.0), least), F.lit(4))
    return counted.select(*runs.columns, "encoding", F.floor(F.log2(n)).alias("length_class"), p.alias("p"), (n * F.log2(k)).alias("bits"))


def random_limits(tested: DataFrame) -> DataFrame:
    """Per encoding and length class the p-value from which strings count as random.

    It is the loosest limit above which ordinary strings, apart from chance
    (two standard deviations), are at most ``FALSE_ALARMS`` of all.
    """
    counts = tested.groupBy("encoding", "length_class").agg(*[F.count_if(F.col("p") >= limit).alias(f"above_{i}") for i, limit in enumerate(LIMITS)])
    upper = F.col(f"above_{len(LIMITS) - 1}") / (1 - LIMITS[-1])
    fits = [F.when(F.col(f"above_{i}") * (1 - FALSE_ALARMS) - upper * (1 - limit) <= 2 * F.sqrt(f"above_{i}"), limit) for i, limit in enumerate(LIMITS)]
    return counts.select("encoding", "length_class", F.coalesce(*fits, F.lit(LIMITS[-1])).alias("limit"))


def find_secrets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scan ``documents``: the rows without their text but with ``text_key``, and spans per ``text_key`` that has any.

    ``announced`` holds the patterns' spans, ``added`` those of the randomness tests
    that lie outside of them; both are arrays of (start, kind, end), kind being the place in ``KINDS``.
    """
    key = w.free_name(documents, "text_key")
    text = F.coalesce("text", F.lit(""))
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("text", "announced", "runs")]
    mixed = F.filter(located(text, RUN), lambda x: x["match"].rlike("[0-9]") & x["match"].rlike("[A-Za-z]"))
    scanned = w.stored(documents.select(*rest, F.md5(text).alias(key), announced_spans(text).alias("announced"), mixed.alias("runs")), "secret-candidates")
    holding = (scanned.where((F.size("announced") > 0) | (F.size("runs") > 0))
               .select(F.col(key).alias("text_key"), "announced", "runs").dropDuplicates(["text_key"]))
    tested = w.stored(randomness(holding.select("text_key", "announced", F.inline("runs"))), "tested-strings")
    apart = ~F.exists("announced", lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start")))
    random = (tested.join(F.broadcast(random_limits(tested)), ["encoding", "length_class"])
              .where((F.col("bits") >= MIN_BITS) & (F.col("p") >= F.col("limit")) & apart)
              .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", F.lit(3).alias("kind"), "end"))).alias("added")))
    spans = (holding.select("text_key", "announced").join(random, "text_key", "left")
             .withColumn("added", F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>")))
             .where((F.size("announced") > 0) | (F.size("added") > 0)))
    return scanned.select(*rest, F.col(key).alias("text_key")), w.stored(spans, "secret-spans")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``PLACEHOLDER``; no row is dropped."""
    _, spans = find_secrets(documents.select("text"))
    text, start = F.col("text"), F.struct(F.lit("").alias("clean"), F.lit(0).alias("at"))

    def step(seen: Column, x: Column) -> Column:
        between = F.substring(text, seen["at"] + 1, F.greatest(x["start"] - seen["at"], F.lit(0)))
        mark = F.when(x["start"] >= seen["at"], PLACEHOLDER).otherwise("")
        return F.struct(F.concat(seen["clean"], between, mark).alias("clean"), F.greatest(seen["at"], x["end"]).alias("at"))
    key, secret, clean = (w.free_name(documents, name) for name in ("text_key", "secret", "clean"))
    found = spans.select(F.col("text_key").alias(key), F.array_sort(F.concat("announced", "added")).alias(secret))
    cleaned = F.reduce(secret, start, step, lambda seen: F.concat(seen["clean"], F.substring(text, seen["at"] + 1, F.length(text))))
    joined = documents.withColumn(key, F.md5("text")).join(found, key, "left").withColumn(clean, F.when(F.col(secret).isNotNull(), cleaned).otherwise(text))
    return joined.select(*[F.col(clean).alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def document_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, and the spans of all secrets."""
    scanned, spans = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    announced, added = F.coalesce("announced", none), F.coalesce("added", none)
    kinds = F.transform(announced, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{name}") for i, name in enumerate(KINDS[:3])]
    return scanned.join(spans, "text_key", "left").select(
        "doc_id", *counts, F.sha2(listed(announced), 256).alias("base_sha256"), listed(F.array_sort(F.concat(announced, added))).alias("spans"))
