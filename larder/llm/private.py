"""Personal data in texts: what patterns find, and terms that give a found value away.

Patterns find mail addresses, IP addresses, card and phone numbers.  A term in a text with such a value
may reveal it even when the value itself is hidden.  How strongly it does is estimated from the
whole corpus: the mutual information of term and value, as a share of all the information that
the value carries.  Terms over one threshold are generalised, over a higher one removed.
Everything is written with SQL functions, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir

# A match may begin where the last one ended or where no run of the same characters is cut, which
# finds the same matches as trying every character, in time proportional to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters without which a kind can't occur.
_NEEDED = {"email": "@", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A term counts from the share of a value's information that it gives away.
GENERALISE_FROM, REMOVE_FROM = 0.9, 0.97
#: Differing surroundings of a value in which it must have met a term, and how far they reach to each side.
LEAST_CONTEXTS, CONTEXT_CHARACTERS = 3, 100
#: Terms of so few documents go to every task; more are joined by a shuffle.
SENT_TO_ALL = 20_000
_WORD_BREAK = r"[^\p{L}\p{N}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit at its end."""
    backwards = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": (length <= 19) & passes_luhn(_digits(value)),
        "phone": length.between(9, 15),
    }[kind]


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern, as (kind, start, end, value) in code points, the end exclusive."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def span(start: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(spans: Column, part: Column) -> Column:
        last = F.when(F.size(spans) > 0, F.element_at(spans, F.greatest(F.size(spans), F.lit(1)))["end"]).otherwise(0)
        return F.concat(spans, F.array(span(last + F.length(part["before"]), part["value"])))

    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), none, add)


def personal_spans(text: Column) -> Column:
    """The personal data that patterns find in a text: (kind, start, end, value), by kind and place.

    Matches of a kind don't overlap, matches of different kinds may.  A null text is empty.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def found(kind: str) -> Column:
        spans = F.filter(_located(text, F.lit(PATTERNS[kind]), kind), lambda s: _is_valid(kind, s["value"]))
        there = text.contains(_NEEDED[kind]) if kind in _NEEDED else text.rlike(PATTERNS[kind])
        return F.when(there, spans).otherwise(none)

    return F.concat(*[found(kind) for kind in PATTERNS])


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms that give personal values away, from texts with their spans (_key, text, spans).

    Returns value, term and disclosure, the share (up to 1) of the value's information that
    the term carries.  A term is a run of letters and digits.  It counts by how often it stands
    beside the value, or anywhere in a text that holds it, whichever says more.
    """
    words = found.select(F.explode(F.split("text", _WORD_BREAK)).alias("term"))
    counts = words.where(F.col("term") != "").groupBy("term").agg(F.count(F.lit(1)).alias("anywhere"))
    near = found.select("_key", "text", F.col("spans.value").alias("held"), F.posexplode("spans").alias("at", "span")).select(
        "_key", F.col("span.value").alias("value"), (F.array_position("held", F.col("span.value")) == F.col("at") + 1).alias("first"),
        F.substring("text", F.greatest(F.col("span.start") + 1 - CONTEXT_CHARACTERS, F.lit(1)),
                    F.least(F.col("span.start"), F.lit(CONTEXT_CHARACTERS))).alias("before"),
        F.substring("text", F.col("span.end") + 1, F.lit(CONTEXT_CHARACTERS)).alias("after"))
    # Words that the edge of the surroundings may have cut are left out.
    whole = F.concat(F.regexp_replace("before", r"^[\p{L}\p{N}]+", ""), F.lit(" "), F.regexp_replace("after", r"[\p{L}\p{N}]+$", ""))
    contexts = near.select("_key", "value", "first", whole.alias("context")).checkpoint()
    beside = (contexts.groupBy("value", "context").agg(F.count(F.lit(1)).alias("times"))
              .select("value", "times", F.explode(F.split("context", _WORD_BREAK)).alias("term")).where(F.length("term") > 2)
              .groupBy("value", "term").agg(F.sum("times").alias("together"), F.count(F.lit(1)).alias("contexts")))

    # In whole texts a value counts once for each text, with its first surroundings.
    firsts = contexts.where("first").select("_key", "value", F.xxhash64("context").alias("context"))
    frequent = firsts.select("value", "context").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("contexts"))
    holders = firsts.join(frequent.where(F.col("contexts") >= LEAST_CONTEXTS).select("value"), "value").distinct().checkpoint()
    texts = found.select("_key", "text").join(F.broadcast(holders) if holders.count() <= SENT_TO_ALL else holders, "_key")
    hidden = F.transform(personal_spans(F.col("text")), lambda s: F.struct(s["start"], s["end"], F.lit("removed").alias("kind")))
    in_text = (texts.select("value", "context", F.explode(F.split(sanitised(F.col("text"), hidden), _WORD_BREAK)).alias("term"))
               .where(F.length("term") > 2).groupBy("value", "context", "term").agg(F.count(F.lit(1)).alias("times"))
               .groupBy("value", "term").agg(F.sum("times").alias("together"), F.count(F.lit(1)).alias("contexts")))

    def with_values(met: DataFrame, held: DataFrame) -> DataFrame:
        values = held.groupBy("value").agg(F.count(F.lit(1)).alias("value_times"))
        return met.where(F.col("contexts") >= LEAST_CONTEXTS).join(values, "value")

    # A capital at the start of a sentence doesn't make a common word rare, so whole texts count both forms.
    both = counts.groupBy(F.lower("term").alias("folded")).agg(F.sum("anywhere").alias("anywhere"))
    far = with_values(in_text, firsts).withColumn("folded", F.lower("term")).join(both, "folded").drop("folded")
    met = with_values(beside, contexts).join(counts, "term").unionByName(far)
    total = counts.agg(F.sum("anywhere").alias("total"))
    # One row joins to all: the number of words of the corpus.
    scored = met.join(F.broadcast(total))
    information = F.log(F.col("total") / F.col("value_times"))
    mutual = F.log(F.least(F.col("together") / F.col("anywhere"), F.lit(1.0)) * F.col("total") / F.col("value_times"))
    disclosed = scored.groupBy("value", "term").agg(F.max(mutual / information).alias("disclosure"))
    return disclosed.where(F.col("disclosure") >= GENERALISE_FROM)


def _replacement(kind: Column) -> Column:
    return F.when(kind == "removed", F.lit("")).otherwise(F.concat(F.lit("["), kind, F.lit("]")))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind; of overlapping spans the first counts."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], before, _replacement(span["kind"]))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    whole = F.aggregate(in_order, begin, add, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def find_private(documents: DataFrame, spans: str = "spans") -> DataFrame:
    """Add the personal data of every whole text (doc_id, text): spans of (kind, start, end, value).

    Kinds are email, ip, card and phone, then term (generalised) and removed for terms that
    reveal a value found in the same text.  Terms never overlap the other kinds.  All columns
    and repeated rows stay; a null text has no spans; a column already named `spans` is an error.
    """
    if spans.lower() in (c.lower() for c in documents.columns):
        raise ValueError(f"the table already has a column named {spans}")
    ensure_checkpoint_dir(documents.sparkSession)
    based = documents.withColumn(spans, personal_spans(F.col("text")))
    key = F.xxhash64("doc_id", "text").alias("_key")
    named = based.select(key, F.coalesce("text", F.lit("")).alias("text"), F.col(spans).alias("spans"))
    terms = revealing_terms(named)
    held = named.where(F.size("spans") > 0).select("_key", F.explode("spans.value").alias("value")).distinct()
    by_text = held.join(terms, "value").groupBy("_key").agg(
        F.collect_set(F.when(F.col("disclosure") < REMOVE_FROM, F.col("term"))).alias("_general"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term"))).alias("_removed")).checkpoint()
    joined = based.withColumn("_key", key).join(F.broadcast(by_text) if by_text.count() <= SENT_TO_ALL else by_text, "_key", "left")

    def added(terms: str, kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))
        free = F.filter(_located(F.col("text"), pattern, kind), lambda t: ~F.exists(
            spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
        return F.when(F.size(terms) > 0, free).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))

    every = F.when(F.col("_general").isNull(), F.col(spans)).otherwise(
        F.concat(spans, added("_general", "term"), added("_removed", "removed")))
    return joined.select(*documents.columns, every.alias(spans))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of each kind and a fingerprint of the patterns' spans, per document (doc_id, spans)."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
