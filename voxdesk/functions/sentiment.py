"""Lexicon-based compound polarity of review texts (a VADER-style scorer).

The rules, applied to the tokens of one text (see `voxdesk.functions.text`):

1. A token whose lexicon kind is ``valence`` has v = its weight.  If the token
   is all capitals and the text is not, v moves ``CAPS_SHIFT`` away from zero
   (a zero valence moves down).
2. Each booster or dampener among the three preceding tokens adds its lexicon
   weight (+0.293 / -0.293 in the shipped lexicon) away from zero, scaled by
   distance 1, 0.95, 0.9, nearest first (a zero valence counts as positive).
3. Then each negation among the three preceding tokens multiplies v by its
   lexicon weight (-0.74).
4. If the text has the token "but", v is halved before its first occurrence
   and multiplied by 1.5 after it.
5. s = sum of v in token order.  A non-zero s moves ``EXCLAIM_SHIFT`` away
   from zero per "!" in the text, at most ``MAX_EXCLAIMS``.
6. score = round(s / sqrt(s^2 + ALPHA), 4); a text with no hits scores 0.0.

The scorer is a per-row expression over higher-order array functions, so
scoring a table is a narrow projection: no shuffle, no join back, and repeated
texts cost nothing but CPU.  The lexicon enters the plan as literal maps of a
few entries each; a token's hash says which of them to look in.  A lexicon that
is too large for a plan is joined to the words of the texts instead, and each
text is scored with a map of the entries that it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxdesk.functions.binding import bind
from voxdesk.functions.text import EDGE_PUNCT_RE, WHITESPACE_RE, is_all_caps, lower_tokens, raw_tokens

# Constants of the published VADER method (Hutto and Gilbert, ICWSM 2014).
CAPS_SHIFT = 0.733  # emphasis of an all-capitals word in mixed-case text
EXCLAIM_SHIFT = 0.292  # emphasis per exclamation mark
MAX_EXCLAIMS = 4
ALPHA = 15.0  # normalisation constant of the compound score
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
DISTANCE_SCALE = [1.0, 0.95, 0.9]  # booster weight by distance 1, 2, 3
CONTRAST_WORD = "but"

ENTRIES_PER_MAP = 8
# The largest lexicon, in entries, that becomes part of the plan.
MOST_LITERALS = 5_000
ENTRY_MAP = "map<string,struct<kind:string,weight:double>>"


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """token (lower-cased) and entry, a struct of kind and weight.  Of entries
    that coincide, the one whose spelling sorts first counts."""
    entry = F.struct(F.col("kind"), F.col("weight").cast("double").alias("weight"))
    return lexicon.where(F.col("token").isNotNull()).groupBy(F.lower("token").alias("token")).agg(F.min_by(entry, "token").alias("entry"))


def lexicon_maps(entries: DataFrame) -> Column:
    """`lexicon_entries` as a literal array of maps from token to entry; a token
    is in the map that its hash numbers."""
    rows = entries.select("token", "entry.*", F.xxhash64("token").alias("hash")).collect()
    maps: list[list[Column]] = [[] for _ in range(1 + len(rows) // ENTRIES_PER_MAP)]
    for r in sorted(rows, key=lambda r: r["token"]):
        value = F.struct(F.lit(r["kind"]).alias("kind"), F.lit(r["weight"]).cast("double").alias("weight"))
        maps[r["hash"] % len(maps)] += [F.lit(r["token"]), value]
    return F.array(*(F.create_map(*m).cast(ENTRY_MAP) for m in maps))


def lexicon_entry(lex: Column, size: Column, token: Column) -> Column:
    """The entry of a lower-case token, null where the lexicon has none."""
    return F.try_element_at(F.get(lex, F.pmod(F.xxhash64(token), size).cast("int")), token)


def compound_score(text: Column, lex: Column) -> Column:
    """Compound polarity of `text` (null for null text) given `lexicon_maps`."""
    low_tokens = lower_tokens(text)

    def with_arrays(toks: Column, ents: Column) -> Column:
        # Facts of the whole text, found once and not once per word.
        whole = F.struct((F.array_position(F.transform(toks, F.lower), CONTRAST_WORD) - 1).alias("but"),
                         is_all_caps(text).alias("caps"))
        return bind(whole, lambda facts: with_facts(toks, ents, facts["but"], facts["caps"]))

    def with_facts(toks: Column, ents: Column, but: Column, text_caps: Column) -> Column:
        n = F.size(ents)

        def token_value(i: Column) -> Column:
            w = F.get(ents, i)["weight"]
            caps = F.when(is_all_caps(F.get(toks, i)) & ~text_caps,
                          F.when(w > 0, F.lit(CAPS_SHIFT)).otherwise(F.lit(-CAPS_SHIFT)))
            v0 = w + F.coalesce(caps, F.lit(0.0))
            mods, negs = [], []
            for d, scale in enumerate(DISTANCE_SCALE, start=1):
                p = F.get(ents, i - d)
                mods.append(F.when((i >= d) & p["kind"].isin("booster", "dampener"), p["weight"] * F.lit(scale))
                            .otherwise(F.lit(0.0)))
                negs.append(F.when((i >= d) & (p["kind"] == "negation"), p["weight"]).otherwise(F.lit(1.0)))
            # Boosters push away from zero in order, nearest first (zero counts as positive).
            v1 = F.aggregate(F.array(*mods), v0, lambda acc, m: acc + F.when(acc < 0, -m).otherwise(m))
            neg = negs[0] * negs[1] * negs[2]
            contrast = (
                F.when(but < 0, F.lit(1.0))
                .when(i < but, F.lit(BUT_BEFORE))
                .when(i > but, F.lit(BUT_AFTER))
                .otherwise(F.lit(1.0))
            )
            return v1 * neg * contrast

        # Positions of valence words; the full rules run only there.
        hits = F.when(n > 0, F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.get(ents, i)["kind"] == "valence")) \
            .otherwise(F.array().cast("array<int>"))
        return F.aggregate(F.transform(hits, token_value), F.lit(0.0), lambda acc, x: acc + x)

    total = bind(raw_tokens(text), lambda toks: bind(
        F.transform(low_tokens, lambda t: lexicon_entry(lex, F.size(lex), t)), lambda ents: with_arrays(toks, ents)))
    bangs = F.least(F.length(text) - F.length(F.regexp_replace(text, "!", "")), F.lit(MAX_EXCLAIMS)).cast("double")
    emphasised = bind(total, lambda s: s + F.when(s > 0, bangs * F.lit(EXCLAIM_SHIFT))
                      .when(s < 0, -(bangs * F.lit(EXCLAIM_SHIFT))).otherwise(F.lit(0.0)))
    score = bind(emphasised, lambda s: F.round(s / F.sqrt(s * s + F.lit(ALPHA)), 4))
    return F.when(text.isNull(), F.lit(None).cast("double")).otherwise(score)


def score_texts(df: DataFrame, text_col: str, lexicon: DataFrame, out_col: str = "sentiment_score",
                most_literals: int = MOST_LITERALS) -> DataFrame:
    """Add the compound score of `text_col` as `out_col` (null for null text)."""
    entries, text = lexicon_entries(lexicon), F.col(text_col)
    if entries.limit(most_literals + 1).count() <= most_literals:
        return df.withColumn(out_col, compound_score(text, lexicon_maps(entries)))
    key = F.sha2(text, 256).alias("_text")
    words = df.select(key, F.explode(F.array_distinct(lower_tokens(text))).alias("token")).distinct()
    needed = words.join(entries, "token").groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("token", "entry"))).alias("_entries"))
    found = df.withColumn("_text", key).join(needed, "_text", "left")
    own = F.coalesce(F.col("_entries"), F.create_map().cast(ENTRY_MAP))
    return found.withColumn(out_col, compound_score(text, F.array(own))).drop("_text", "_entries")
