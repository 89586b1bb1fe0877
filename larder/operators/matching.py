"""Record linkage between the catalogue, count sheets and the POS price feed.

Cheap exact matches run first and fuzzy matching only sees what is left.  Fuzzy
candidates come from equi-joins that lose no qualifying pair (blocking): brand
containment is tested on distinct brands through their substrings, and size fit
through equal size text or adjacent log-scale gram buckets.  Texts that meet are
compared from the highest bound on their similarity down, until none can be better.
"""

from __future__ import annotations

import difflib
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from larder.functions import barcodes as B
from larder.functions.numbers import DEC, SIGNED_DECIMAL, round_half_up
from larder.functions.similarity import similarity
from larder.functions.sizes import grams
from larder.functions.text import substrings, trimmed, words_key
from larder.operators.catalog import conform_price_feed, strip_brand
from larder.operators.common import STANDARD_SELLING, latest_rate
from larder.operators.names import NAME_BLOCK, closest_names, ratio_bounds
from larder.session import stored

SIZE_TOLERANCE = 0.06
FUZZY_CUTOFF = 0.45
#: Item texts of one brand and size that are compared in one task.
ITEMS_PER_TASK = 4096
CLOSEST_NAME_CUTOFF = 0.72


def _t(c: str) -> Column:
    return trimmed(F.coalesce(F.col(c), F.lit("")))


# ----------------------------------------------------------------------------------
# Exact and variant barcodes

def match_barcode_exact(items: DataFrame, sheet: DataFrame) -> DataFrame:
    """Items to count-sheet rows by exact barcode; the last sheet row per barcode wins."""
    last = (sheet.select(_t("upc").alias("barcode"), "sheet_file", F.col("src_row").cast("bigint"))
            .where(F.col("barcode") != "")
            .groupBy("barcode").agg(F.max_by(F.struct("sheet_file", "src_row"), F.struct("sheet_file", "src_row"))
                                    .alias("r")))
    bc = items.select("item_code", F.posexplode("barcodes").alias("pos", "barcode"))
    return (bc.join(last, "barcode").groupBy("item_code")
            .agg(F.min_by(F.struct("barcode", "r.sheet_file", "r.src_row"), "pos").alias("m"))
            .select("item_code", "m.*"))


def variant_owners(feed: DataFrame) -> DataFrame:
    """Each barcode variant of the cleaned feed: its owner (smallest feed_row) and competitors."""
    v = (feed.select("feed_row", F.explode(F.array_distinct(F.concat(B.variants(F.col("upc")),
                                                                    B.variants(F.col("alt_upc"))))).alias("variant")))
    return v.groupBy("variant").agg(F.min("feed_row").alias("feed_row"),
                                    F.count_distinct("feed_row").alias("competing_rows"))


def match_barcode_variants(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Enabled items to cleaned feed rows through barcode variants, first feed row owning each."""
    owners = variant_owners(feed)
    bc = (items.where(~F.col("disabled"))
          .select("item_code", F.posexplode("barcodes").alias("bpos", "barcode"))
          .select("item_code", "bpos", "barcode", F.posexplode(B.variants(B.digits(F.col("barcode"))))
                  .alias("vpos", "variant")))
    # One aggregate a column, so that columns nobody asks for are neither counted nor moved.
    return bc.join(owners, "variant").groupBy("item_code").agg(*[
        F.min_by(c, F.struct("bpos", "vpos")).alias(c) for c in ("feed_row", "barcode", "variant", "competing_rows")])


# ----------------------------------------------------------------------------------
# Fuzzy brand, size and description

def norm(c: Column) -> Column:
    """Lower-case, non-word characters to spaces, spaces collapsed, trimmed; null is ''."""
    return words_key(c)


def _gram_bucket(g: Column) -> Column:
    width = -math.log(1.0 - SIZE_TOLERANCE)
    return F.floor(F.log(g) / F.lit(width)).cast("bigint")


def _brand_pairs(item_brands: DataFrame, feed_brands: DataFrame) -> DataFrame:
    """Distinct (eb, cb) non-empty brand pairs where one contains the other."""
    eb = item_brands.where(F.col("eb") != "").distinct()
    cb = feed_brands.where(F.col("cb") != "").distinct()
    in_feed = cb.select("cb", F.explode(substrings(F.col("cb"), F.length("cb"))).alias("eb")).join(eb, "eb")
    in_item = eb.select("eb", F.explode(substrings(F.col("eb"), F.length("eb"))).alias("cb")).join(cb, "cb")
    return in_feed.select("eb", "cb").unionByName(in_item.select("eb", "cb")).distinct()


def _size_keys(size_text: Column, g: Column, spread: bool) -> Column:
    """Join keys for size fit: the normalised text, and gram buckets (neighbours too on one side)."""
    text_key = F.array(F.concat(F.lit("s:"), size_text))
    b = _gram_bucket(g)
    buckets = F.array(*[F.concat(F.lit("g:"), (b + d).cast("string")) for d in ((-1, 0, 1) if spread else (0,))])
    return F.when(g > 0, F.concat(text_key, buckets)).otherwise(text_key)


def _best_rows(items: pa.Table, rows: pa.Table, cutoff: float) -> pa.Table:
    """For each item text the most similar text of the rows whose size fits; ties go to the smallest feed_row."""
    texts, sizes = items["itext"].to_pylist(), items["ig"].to_numpy()
    best = [(cutoff, -math.inf)] * len(texts)
    matcher = difflib.SequenceMatcher(None)
    by_text = len(texts) > 0 and items["size_key"][0].as_py().startswith("s:")
    for first in range(0, rows.num_rows, NAME_BLOCK):
        block = rows.slice(first, NAME_BLOCK)
        known, numbers, grams_of = block["text"].to_pylist(), block["feed_row"].to_pylist(), block["fg"].to_numpy()
        fits = {}
        for size in np.unique(sizes):
            close = (size > 0) & (grams_of > 0) & (np.abs(size - grams_of) <= SIZE_TOLERANCE * np.maximum(size, grams_of) * (1 + 1e-9))
            close[close] = np.abs(size - grams_of[close]) / np.maximum(size, grams_of[close]) <= SIZE_TOLERANCE
            # Sizes of equal text that are also close in grams have met by their grams.
            fits[size] = np.flatnonzero(~close if by_text else close)
        if not any(map(len, fits.values())):
            continue
        for i, bound in enumerate(ratio_bounds(texts, known)):
            if not texts[i]:
                bound = np.array([not text for text in known], float)  # two empty texts are equal
            near = fits[sizes[i]]
            near = near[bound[near] >= best[i][0]]
            for j in near[np.argsort(-bound[near], kind="stable")]:
                if bound[j] < best[i][0]:
                    break
                matcher.set_seqs(texts[i], known[j])
                best[i] = max(best[i], (matcher.ratio(), -numbers[j]))
    found = [i for i, (_, number) in enumerate(best) if number > -math.inf]
    return items.select(["eb", "itext", "isize", "ig"]).take(pa.array(found, pa.int64())).append_column(
        "feed_row", pa.array([-best[i][1] for i in found], pa.int64())).append_column(
        "score", pa.array([best[i][0] for i in found], pa.float64()))


def match_fuzzy_brand_size(items: DataFrame, feed: DataFrame, cutoff: float = FUZZY_CUTOFF) -> DataFrame:
    """Best fitting feed row per enabled item with description similarity >= ``cutoff``.

    Distinct texts meet in groups by brand and size, and only the best row of each leaves its
    group, so pairs are never stored.
    """
    unread = F.lit(-1.0)  # a size that doesn't read in grams
    it = items.where(~F.col("disabled")).select(
        "item_code", norm(F.col("brand")).alias("eb"),
        norm(strip_brand(F.col("item_name"), trimmed(F.coalesce("brand", F.lit(""))))).alias("itext"),
        norm(F.col("package_size")).alias("isize"), F.coalesce(grams(F.col("package_size")), unread).alias("ig"))
    fd = (feed.select("feed_row", norm(F.col("brand")).alias("cb"), norm(F.col("size")).alias("fsize"),
                      F.coalesce(grams(F.col("size")), unread).alias("fg"),
                      F.explode(F.array_distinct(F.array(*[norm(F.col(c)) for c in ("description", "expanded", "pos")]))).alias("text"))
          .groupBy("cb", "fsize", "fg", "text").agg(F.min("feed_row").cast("bigint").alias("feed_row")))
    # Feed rows stand under their brand and under "*", where items without a brand meet them all.
    own = it.select("eb").distinct()
    brands = (_brand_pairs(own, feed.select(norm(F.col("brand")).alias("cb"))).select("eb", F.col("cb").alias("brand_key"))
              .unionByName(own.select("eb", F.when(F.col("eb") == "", "*").otherwise("").alias("brand_key"))))
    asked = (stored(it.drop("item_code").distinct().join(brands, "eb"), "matching", "asked")
             .withColumn("size_key", F.explode(_size_keys(F.col("isize"), F.col("ig"), True))))
    known = (fd.select("text", "feed_row", "fg", F.explode(F.array("cb", F.lit("*"))).alias("brand_key"),
                       _size_keys(F.col("fsize"), F.col("fg"), False).alias("size_keys"))
             .select("text", "feed_row", "fg", "brand_key", F.explode("size_keys").alias("size_key")))
    group = ["brand_key", "size_key"]
    # Stored, so that this short table is sent to the feed's texts instead of both being shuffled.
    blocks = stored(asked.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / ITEMS_PER_TASK).alias("blocks")), "matching", "blocks")
    key = [*group, "block"]
    # A stated number of partitions keeps adaptive execution from folding these small rows into one slow task.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = asked.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("itext"), "blocks")).drop("blocks")
    right = known.join(blocks, group).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("blocks")
    found = left.repartition(tasks, *key).groupBy(*key).cogroup(right.repartition(tasks, *key).groupBy(*key)).applyInArrow(
        lambda some, rows: _best_rows(some, rows, cutoff), "eb string, itext string, isize string, ig double, feed_row bigint, score double")
    best = F.max_by(F.struct("feed_row", "score"), F.struct("score", (-F.col("feed_row")).alias("r"))).alias("m")
    text = ["eb", "itext", "isize", "ig"]
    return (it.join(found.groupBy(*text).agg(best).select(*text, "m.*"), text).groupBy("item_code").agg(best)
            .select("item_code", "m.feed_row", "m.score"))


def score_name_pairs(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Similarity of item names and feed descriptions for pairs sharing an exact barcode."""
    bc = items.select("item_code", "item_name", F.explode(F.array_distinct("barcodes")).alias("upc"))
    fd = feed.select("feed_row", _t("upc_code").alias("upc"), "expanded_description")
    pairs = bc.join(fd, "upc").dropDuplicates(["item_code", "feed_row"])
    return pairs.select("item_code", "feed_row",
                        similarity(F.coalesce("item_name", F.lit("")),
                                   F.coalesce("expanded_description", F.lit(""))).alias("score"))


# ----------------------------------------------------------------------------------
# Closest lower-cased name

def closest_name_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with a usable price (price column first) and their match name and key."""
    p, a = F.coalesce(F.col("price"), F.lit("")), F.coalesce(F.col("active_price"), F.lit(""))
    text = trimmed(F.when(p != "", p).otherwise(a))
    value = F.when(text.rlike(SIGNED_DECIMAL), text.try_cast("decimal(38,10)"))
    e, pos = (trimmed(F.coalesce(F.col(c), F.lit(""))) for c in ("expanded_description", "pos_description"))
    name = F.when(e != "", e).otherwise(pos)
    return (feed.select(F.col("feed_row").cast("bigint"), name.alias("fname"),
                        B.trimmed_key(F.col("upc_code")).alias("fupc"), round_half_up(value, 4).alias("price"))
            .where(F.col("price") > 0))


def match_closest_name(items: DataFrame, feed: DataFrame, cutoff: float = CLOSEST_NAME_CUTOFF) -> DataFrame:
    """Enabled items to feed rows by trimmed barcode, else the closest lower-cased name.

    Names are compared by :func:`larder.operators.names.closest_names`, which finds the same
    match as comparing every item name with every feed name.
    """
    fr = closest_name_feed(feed)
    it = items.where(~F.col("disabled")).select(
        "item_code", B.trimmed_key(F.try_element_at("barcodes", F.lit(1))).alias("iupc"),
        F.lower(F.coalesce("item_name", F.lit(""))).alias("iname"))
    by_upc = (fr.where(F.col("fupc") != "").groupBy("fupc")
              .agg(F.min_by(F.struct("feed_row", "price"), "feed_row").alias("m")))
    upc_hit = (it.where(F.col("iupc") != "").join(by_upc, it["iupc"] == by_upc["fupc"])
               .select("item_code", F.lit("upc").alias("method"), "m.feed_row", "m.price"))
    names = (fr.where(F.col("fname") != "").select(F.lower("fname").alias("cand"), "feed_row", "price")
             .groupBy("cand").agg(F.min_by(F.struct("feed_row", "price"), "feed_row").alias("m"))
             .select("cand", "m"))
    todo = it.join(upc_hit.select("item_code"), "item_code", "left_anti")
    qnames = todo.select("iname").distinct().where(F.col("iname") != "")
    scored = closest_names(qnames, names.select("cand"), cutoff).join(names, "cand").select("iname", "m")
    name_hit = todo.join(scored, "iname").select("item_code", F.lit("name").alias("method"), "m.feed_row", "m.price")
    return upc_hit.unionByName(name_hit)


# ----------------------------------------------------------------------------------
# Price synchronisation

def sync_pos_prices(items: DataFrame, feed_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """New standard selling price per enabled item: barcode match first, then fuzzy."""
    feed = conform_price_feed(feed_raw)
    enabled = items.where(~F.col("disabled"))
    bc = stored(match_barcode_variants(enabled, feed).select("item_code", "feed_row", F.lit("barcode").alias("method")),
                "matching", "barcodes")
    rest = enabled.join(bc.select("item_code"), "item_code", "left_anti")
    fz = match_fuzzy_brand_size(rest, feed).select("item_code", "feed_row", F.lit("fuzzy").alias("method"))
    matches = bc.unionByName(fz).join(feed.select("feed_row", F.col("price").alias("new_rate")), "feed_row")
    old = latest_rate(prices, STANDARD_SELLING, "old_rate")
    j = enabled.select("item_code").join(matches, "item_code", "left").join(old, "item_code", "left")
    method = F.coalesce(F.col("method"), F.lit("none"))
    new, oldr = F.col("new_rate").cast(DEC), F.col("old_rate").cast(DEC)
    action = (F.when(method == "none", F.lit("unmatched")).when(oldr.isNull(), F.lit("insert"))
              .when(F.abs(new - oldr) >= F.lit(0.01), F.lit("update")).otherwise(F.lit("unchanged")))
    return j.select("item_code", method.alias("method"), F.col("feed_row").cast("bigint"), new.alias("new_rate"),
                    oldr.alias("old_rate"), action.alias("action"))


def sync_prices_by_closest_name(items: DataFrame, feed_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Second price sync by trimmed barcode or closest name; moves over half a cent are updates."""
    enabled = items.where(~F.col("disabled"))
    m = match_closest_name(enabled, feed_raw)
    old = latest_rate(prices, STANDARD_SELLING, "old_rate")
    j = enabled.select("item_code").join(m, "item_code", "left").join(old, "item_code", "left")
    method = F.coalesce(F.col("method"), F.lit("none"))
    new, oldr = F.col("price").cast(DEC), F.coalesce(F.col("old_rate"), F.lit(0)).cast(DEC)
    action = (F.when(method == "none", F.lit("unmatched"))
              .when(F.abs(new - oldr) > F.lit(0.005), F.lit("update")).otherwise(F.lit("unchanged")))
    return j.select("item_code", method.alias("method"), F.col("feed_row").cast("bigint"), new.alias("new_rate"),
                    oldr.alias("old_rate"), action.alias("action"))


# ----------------------------------------------------------------------------------
# Brand terms

def brand_alias_candidates(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Catalogue and feed brand pairs where one contains the other or a catalogue word is in the feed brand.

    Containment becomes equi-joins on the substrings of distinct brands.
    """
    cat = items.select(F.lower(_t("brand")).alias("catalog_brand")).where(F.col("catalog_brand") != "").distinct()
    fb = feed.select(F.lower(_t("brand_description")).alias("feed_brand")).where(F.col("feed_brand") != "").distinct()
    words = cat.select("catalog_brand", F.explode(F.split("catalog_brand", r"\s+")).alias("w")).where(F.col("w") != "")
    fsubs = fb.select("feed_brand", F.explode(substrings(F.col("feed_brand"), F.length("feed_brand"))).alias("w"))
    by_word = words.join(fsubs, "w").select("catalog_brand", "feed_brand")
    csubs = cat.select("catalog_brand", F.explode(substrings(F.col("catalog_brand"), F.length("catalog_brand")))
                       .alias("feed_brand"))
    feed_in_cat = csubs.join(fb, "feed_brand").select("catalog_brand", "feed_brand")
    return by_word.unionByName(feed_in_cat).distinct()


#: Terms are looked up by a piece of this many characters, shorter ones whole.
PIECE_LENGTH = 4


def _pieces(text: Column, length: int) -> Column:
    """The distinct pieces of a text that are `length` characters long; none if the text is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (length - 1), F.lit(1)))
    return F.when(F.length(text) >= length, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length)))))


def texts_containing(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """All (term, text) pairs where the text contains the term.

    Both tables hold distinct, non-empty values, in columns term and text.  A term is looked up
    by its rarest piece among the texts, and only texts with that piece are searched for it.
    """
    short = terms.where(F.length("term") < PIECE_LENGTH)
    whole = [texts.select("text", F.explode(_pieces(F.col("text"), n)).alias("term")).join(short, "term") for n in range(1, PIECE_LENGTH)]
    pieces = texts.select("text", F.explode(_pieces(F.col("text"), PIECE_LENGTH)).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = (terms.select("term", F.explode(_pieces(F.col("term"), PIECE_LENGTH)).alias("piece"))
              .join(counts, "piece").groupBy("term").agg(F.min(F.struct("n", "piece")).alias("rarest")))
    long = rarest.select("term", "rarest.piece").join(pieces, "piece").where(F.contains("text", "term"))
    return reduce(DataFrame.unionByName, [long.select("term", "text"), *[w.select("term", "text") for w in whole]])


def keyword_coverage(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Per catalogue brand term: feed rows whose brand or description contains it, and the first three."""
    terms = items.select(norm(F.col("brand")).alias("term")).where(F.col("term") != "").distinct()
    rows = feed.select(F.col("feed_row").cast("bigint"), F.explode(F.array_distinct(F.array(
        norm(F.col("brand_description")), norm(F.col("expanded_description"))))).alias("text")).where(F.col("text") != "")
    hits = texts_containing(terms, rows.select("text").distinct()).join(rows, "text").select("term", "feed_row").distinct()
    first3 = Window.partitionBy("term").orderBy("feed_row")
    top3 = (hits.withColumn("_r", F.row_number().over(first3)).where(F.col("_r") <= 3)
            .groupBy("term").agg(F.sort_array(F.collect_list("feed_row")).alias("samples")))
    counts = hits.groupBy("term").agg(F.count(F.lit(1)).alias("hits"))
    return (terms.join(counts, "term", "left").join(top3, "term", "left")
            .select("term", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce("samples", F.array().cast(ArrayType(LongType()))).alias("samples")))
