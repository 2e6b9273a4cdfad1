"""Secrets in text: known forms, and strings that look random.

Three patterns find assigned credentials, cloud access keys and long hex
strings.  Other long strings go through a battery of randomness tests for the
encoding their characters suggest: a chi-squared test of uniform use of its
alphabet, a runs test and a test of serial correlation.  A string must pass
all three, and be more even than ordinary text of its length would be by
chance; the chance allowed is set over all candidates of the corpus, so that
a bounded share of the findings is false (Benjamini and Hochberg, 1995).
Strings with few digits have a limit of their own: most of them are words,
paths and separator lines, whose number would hide the keys among the rest.

Everything is built-in column functions, with no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxdesk.functions.binding import bind
from voxdesk.llm.storage import materialize


@dataclass(frozen=True)
class Form:
    """A known form: `value` is the group whose length must reach `least`."""

    kind: str
    pattern: str
    value: int
    least: int


FORMS = (
    Form("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Form("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    Form("hex", r"([0-9a-f]+)", 1, 16),
)
# What a text must hold for a form to be searched in it.
HINTS = {"assign": r"(?i:password|passwd|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{14}", "hex": "[0-9a-f]{16}"}
# Runs of encoding characters: where one begins, it is taken whole.
RANDOM = Form("random", r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+={0,2})", 1, 20)

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings by the characters a string keeps to, the narrowest first.
ENCODINGS = (
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z]+$", UPPER),
    ("^[a-z]+$", LOWER),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[a-z0-9]+$", LOWER + DIGITS),
    ("^[A-Z0-9]+$", UPPER + DIGITS),
    ("^[A-Za-z]+$", UPPER + LOWER),
    ("^[A-Za-z0-9+/_-]+$", UPPER + LOWER + DIGITS + "+/"),
)
# Sum of squared character shares in ordinary words, and in ids and dates.
WORD_SQUARES, NUMBER_SQUARES = 0.055, 0.16
ALPHA = 0.001
FALSE_SHARE = 0.01

SPAN = "struct<start:int,end:int,kind:string,value:string>"


def form_spans(text: Column, form: Form) -> Column:
    """Spans of a form, leftmost first and apart from each other, in code points.

    The pattern led by everything since the match before gives where each
    match ends; the pattern alone gives how long it is."""
    all_of = lambda pattern, group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.arrays_zip(
        F.transform(all_of(r"\G(?s:.*?)" + form.pattern, 0), F.length).alias("step"),
        F.transform(all_of(form.pattern, 0), F.length).alias("length"),
        all_of(form.pattern, form.value).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, match: Column) -> Column:
        end = state["at"] + match["step"]
        span = F.struct((end - match["length"]).alias("start"), end.alias("end"), F.lit(form.kind).alias("kind"),
                        match["value"].alias("value"))
        kept = F.when(F.length(match["value"]) >= form.least, F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), kept.otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, start, add, lambda state: state["spans"])


def upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, to about 0.0002 (Page, 1977)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(value: Column) -> Column:
    """The test battery on one string: whether it passes as random, and how
    likely ordinary text of its length would use its alphabet as evenly."""
    body = F.regexp_replace(value, "=+$", "")
    alphabet = F.lit(None).cast("string")
    for pattern, letters in reversed(ENCODINGS):
        alphabet = F.when(body.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    parts = F.struct(F.translate(body, "-_", "+/").alias("body"), alphabet.alias("alphabet"))

    def tests(p: Column) -> Column:
        s, n, size = p["body"], F.length(p["body"]).cast("double"), F.length(p["alphabet"]).cast("double")
        squares = F.aggregate(
            F.array_distinct(F.split(s, "")), F.lit(0.0),
            lambda total, c: total + F.when(c == "", 0.0).otherwise(F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0))))
        chi, free = size * squares / n - n, size - 1
        uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        places = F.transform(F.filter(F.split(s, ""), lambda c: c != ""), lambda c: F.instr(p["alphabet"], c).cast("double"))

        def order_tests(v: Column) -> Column:
            middle = (size + 1) / 2
            above = F.aggregate(v, F.lit(0.0), lambda t, x: t + F.when(x > middle, 1.0).otherwise(0.0))
            pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1),
                               lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            changes = F.aggregate(pairs, F.lit(0.0), lambda t, x: t + F.when((x["a"] > middle) != (x["b"] > middle), 1.0).otherwise(0.0))
            products = F.aggregate(pairs, F.lit(0.0), lambda t, x: t + (x["a"] - middle) * (x["b"] - middle))
            both = 2 * above * (n - above)
            spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
            variance = (size * size - 1) / 12
            return F.struct((F.abs(changes - both / n) / spread).alias("runs"),
                            (F.abs(products) / (variance * F.sqrt(n - 1))).alias("serial"))

        def verdict(o: Column) -> Column:
            passes = (upper_tail(uneven) >= ALPHA) & (2 * upper_tail(o["runs"]) >= ALPHA) & (2 * upper_tail(o["serial"]) >= ALPHA)
            # In ordinary text the statistic grows by this much with each character.
            excess = size * F.when(size > 16, WORD_SQUARES).otherwise(NUMBER_SQUARES) - 1
            as_text = upper_tail((free + n * excess - chi) / F.sqrt(2 * free + 4 * n * excess))
            return F.struct(passes.alias("passes"), as_text.alias("chance"))

        return bind(bind(places, order_tests), verdict)

    return bind(parts, tests)


def _wordlike(value: Column) -> Column:
    """Fewer than three digits, or no letter."""
    return ~value.rlike("[A-Za-z]") | (F.length(F.regexp_replace(value, "[^0-9]", "")) < 3)


def find_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", whole_rows: bool = False) -> DataFrame:
    """doc_id, known (spans of the known forms) and candidates (other strings
    with their chance of being ordinary text)."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    known = F.concat(*(F.when(body.rlike(HINTS[f.kind]), form_spans(body, f)).otherwise(none) for f in FORMS))
    kinds = F.array(*(F.lit(f.kind) for f in FORMS))
    ordered = F.transform(
        F.array_sort(F.transform(known, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    others = F.filter(F.when(body.rlike(RANDOM.pattern), form_spans(body, RANDOM)).otherwise(none), lambda s: ~s["value"].rlike("^[0-9a-f]+$"))
    tested = F.transform(others, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _wordlike(s["value"]).alias("wordlike"),
                                                     randomness(s["value"]).alias("test")))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), ordered.alias("known"), tested.alias("tested"),
                    *([F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if whole_rows else []))
        .withColumn("candidates", F.filter("tested", lambda c: ~F.exists(
            "known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))))
        .drop("tested")
    )


def discovery_limits(found: DataFrame, false_share: float = FALSE_SHARE) -> dict[bool, float]:
    """For wordlike strings and for others, the largest chance at which at most
    `false_share` of the findings are false.

    Chances are counted in steps of a tenth of a power of ten, so the driver
    gets a few hundred counts however many candidates there are."""
    step = F.floor(-10 * F.log10(F.greatest(F.col("c.test.chance"), F.lit(1e-60))))
    counts = (found.select(F.explode("candidates").alias("c")).groupBy("c.wordlike", step.alias("step"))
              .agg(F.count("*").alias("rows"), F.sum(F.col("c.test.passes").cast("long")).alias("passing")).collect())
    limits = {}
    for wordlike in (False, True):
        group = sorted((r for r in counts if r["wordlike"] == wordlike), key=lambda r: -r["step"])
        total, limit, below = sum(r["rows"] for r in group), 0.0, 0
        for r in group:
            below += r["passing"]
            chance = 10 ** (-r["step"] / 10)
            if chance <= false_share * below / total:
                limit = chance
        limits[wordlike] = limit
    return limits


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 false_share: float = FALSE_SHARE, whole_rows: bool = False) -> DataFrame:
    """Secrets in every whole text: doc_id, known and spans.

    Both are arrays of (start, end, kind) in code points, the end exclusive,
    by start and then by kind: `known` holds the known forms, `spans` those
    and the random strings found by the test battery.  With `whole_rows`, also
    document, the row itself.  A null or empty text
    has none.  Every row is judged by itself, repeated or not; other columns
    are ignored, and an empty table gives an empty result."""
    found = materialize(find_spans(docs, doc_id, text), "secret-spans")
    limits = discovery_limits(found, false_share)
    if whole_rows:
        # Looking twice costs less than keeping a copy of all texts.
        found = find_spans(docs, doc_id, text, whole_rows)
    limit = lambda c: F.when(c["wordlike"], limits[True]).otherwise(limits[False])
    accepted = F.filter("candidates", lambda c: c["test"]["passes"] & (c["test"]["chance"] <= limit(c)))
    more = F.transform(accepted, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.lit(RANDOM.kind).alias("kind")))
    kinds = F.array(*(F.lit(f.kind) for f in FORMS), F.lit(RANDOM.kind))
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    spans = F.transform(F.array_sort(F.transform(F.concat("known", more), order)),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", "known", F.when(F.size(accepted) > 0, spans).otherwise(F.col("known")).alias("spans"),
                        *(["document"] if whole_rows else []))


def masked(text: Column | str, spans: Column | str, mask: str = "[secret]") -> Column:
    """The text with `mask` in the place of each span, or of several that overlap."""
    body = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def put(state: Column, span: Column) -> Column:
        apart = F.concat(state["text"], F.substring(body, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], apart).otherwise(state["text"]).alias("text"))

    return F.when(F.size(spans) == 0, body).otherwise(F.aggregate(
        spans, start, put, lambda s: F.concat(s["text"], F.substring(body, s["at"] + 1, F.length(body)))))


def written(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
