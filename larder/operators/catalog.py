"""Catalogue jobs: cleaning raw sheets and feeds, text and barcode keys, naming,
classification and numbering of items."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import chain, count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import barcodes as B
from larder.functions.numbers import (DEC, PLAIN_DECIMAL, count_value, leading_number,
                                      parse_sheet_date, plain_decimal, round_half_up,
                                      truncated_or, whole_number)
from larder.functions.rules import (LOAD_DEFAULT_PREFIX, LOAD_PREFIXES, RECODE_DEFAULT_PREFIX,
                                    RECODE_PREFIXES, classify, map_value)
from larder.functions.sizes import grams
from larder.functions.text import (alnum_key, empty_to_null, space_key, strip_leading, trimmed,
                                   words_key)
from larder.operators.common import keep_one
from larder.operators.numbering import ordinal


def _t(c: str) -> Column:
    """Trimmed text with null read as ''."""
    return trimmed(F.coalesce(F.col(c), F.lit("")))


def code_number(prefix: Column, n: Column) -> Column:
    """``PREFIX-0001``: at least four digits, longer numbers kept whole."""
    return F.format_string("%s-%04d", prefix, n.cast("bigint"))


# ----------------------------------------------------------------------------------
# Profiles of the catalogue

def item_counts_by_group(items: DataFrame) -> DataFrame:
    """Items, enabled items and items with positive stored stock per category."""
    return items.groupBy("item_group").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(~F.col("disabled")).alias("enabled"),
        F.count_if(F.col("cases_on_hand") > 0).alias("in_stock"))


def case_pack_readings(items: DataFrame) -> DataFrame:
    """The three readings of the free-text case pack: report, invoice and sheet loader."""
    ipc = F.col("items_per_case")
    return items.select("item_code", "items_per_case",
                        leading_number(ipc).alias("prefix_pack"),
                        whole_number(ipc).alias("whole_pack"),
                        truncated_or(ipc, 1).alias("sheet_pack"))


def standardize_text(items: DataFrame) -> DataFrame:
    """The three lower-cased match keys of item names."""
    name = F.col("item_name")
    return items.select("item_code", words_key(name).alias("words_key"),
                        space_key(name).alias("space_key"), alnum_key(name).alias("alnum_key"))


def standardize_barcodes(feed: DataFrame) -> DataFrame:
    """Digit form, trimmed key, sheet key, numeric key, variants and symbology of feed barcodes."""
    upc = F.coalesce(F.col("upc_code"), F.lit(""))
    d = B.digits(upc)
    return feed.select("feed_row", d.alias("digits"), B.trimmed_key(upc).alias("trimmed_key"),
                       B.sheet_key(upc).alias("sheet_key"), B.numeric_key(upc).alias("numeric_key"),
                       B.variants(d).alias("variants"), B.barcode_type(upc).alias("barcode_type"))


def parse_sizes_to_grams(items: DataFrame) -> DataFrame:
    """Package size in grams (volume read as mass), null when it does not read."""
    return items.select("item_code", "package_size", grams(F.col("package_size")).alias("grams"))


def strip_brand(name: Column, brand: Column) -> Column:
    """Item name without a leading brand (case ignored), trimmed."""
    return trimmed(strip_leading(F.coalesce(name, F.lit("")), F.coalesce(brand, F.lit(""))))


def strip_brand_from_names(items: DataFrame) -> DataFrame:
    """The description used in fuzzy matching: item name minus its leading brand."""
    return items.select("item_code", strip_brand(F.col("item_name"), F.col("brand")).alias("stripped_name"))


def barcode_index(items: DataFrame) -> DataFrame:
    """Flatten barcode lists into the item-barcode child table, in list order, with symbology."""
    kept = F.filter(F.transform(F.coalesce("barcodes", F.array().cast("array<string>")),
                                lambda b: trimmed(b)), lambda b: b.isNotNull() & (b != ""))
    return (items.select("item_code", F.posexplode(kept).alias("pos", "barcode"))
            .select("item_code", (F.col("pos") + 1).cast("int").alias("idx"), "barcode",
                    B.barcode_type(F.col("barcode")).alias("barcode_type")))


def search_catalog(items: DataFrame, item_group: str | None = "Beverages", brand: str | None = None,
                   search: str | None = "water") -> DataFrame:
    """Enabled items filtered by group, brand and a LIKE pattern on code or name, ignoring case.

    Empty arguments are ignored; '%' and '_' in ``search`` stay wildcards.
    """
    cond = ~F.col("disabled")
    if item_group:
        cond = cond & (F.lower(F.col("item_group")) == item_group.lower())
    if brand:
        cond = cond & (F.lower(F.col("brand")) == brand.lower())
    if search:
        pattern = f"%{search.lower()}%"
        cond = cond & (F.lower(F.col("item_code")).like(pattern) | F.lower(F.col("item_name")).like(pattern))
    return items.where(cond).select("item_code", "item_name", "brand", "item_group")


def classify_items(items: DataFrame, preset: str = "description") -> DataFrame:
    """Category of each catalogue item under a keyword preset, beside its stored category.

    ``description`` reads the description; ``brand_description`` reads brand + ' ' +
    description.
    """
    desc = F.coalesce(F.col("description"), F.lit(""))
    text = F.lower(desc) if preset == "description" else \
        F.lower(F.concat(F.coalesce(F.col("brand"), F.lit("")), F.lit(" "), desc))
    return items.select("item_code", F.col("item_group").alias("stored_group"),
                        classify(text).alias("category"),
                        F.lit(preset).alias("preset"))


def classify_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Category of each count-sheet row under both presets."""
    brand, desc = _t("brand"), _t("description")
    return sheet.select("sheet_file", "src_row", brand.alias("brand"), desc.alias("description"),
                        classify(F.lower(desc)).alias("description_category"),
                        classify(F.lower(F.concat(brand, F.lit(" "), desc))).alias("brand_description_category"))


# ----------------------------------------------------------------------------------
# Raw sheet and feed

def conform_stock_sheet(sheet: DataFrame) -> DataFrame:
    """Typed count sheet; rows with neither brand nor description are dropped."""
    brand, desc = _t("brand"), _t("description")
    return (sheet.where((brand != "") | (desc != ""))
            .select("sheet_file", F.col("src_row").cast("bigint"), brand.alias("brand"),
                    desc.alias("description"), empty_to_null(_t("upc")).alias("upc"),
                    _t("size").alias("size"),
                    count_value(F.col("cases_on_hand")).alias("cases"),
                    truncated_or(F.col("items_per_case"), 1).alias("pack"),
                    F.coalesce(round_half_up(plain_decimal(F.col("our_cost")), 4),
                               F.lit(0).cast("decimal(18,4)")).alias("cost"),
                    parse_sheet_date(F.col("expiry_date")).alias("expiry")))


def sheet_drop_counts(sheet: DataFrame) -> DataFrame:
    """Rows the sheet cleaner drops, counted by reason."""
    brand, desc = _t("brand"), _t("description")
    return (sheet.where((brand == "") & (desc == ""))
            .groupBy(F.lit("no_brand_or_description").alias("reason")).count())


def feed_price_text(profile: str = "active_first") -> Column:
    """Chosen price text: the first non-empty of the profile's two columns, trimmed."""
    first, second = ("active_price", "price") if profile == "active_first" else ("price", "active_price")
    a, b = F.coalesce(F.col(first), F.lit("")), F.coalesce(F.col(second), F.lit(""))
    return trimmed(F.when(a != "", a).otherwise(b))


def feed_price(profile: str = "active_first") -> Column:
    """Chosen price as DECIMAL(18,4) when it is a plain decimal number > 0, else null."""
    p = plain_decimal(feed_price_text(profile))
    return F.when(p > 0, round_half_up(p, 4))


def conform_price_feed(feed: DataFrame, profile: str = "active_first") -> DataFrame:
    """Priced feed rows with digit barcodes, trimmed texts and a decimal price.

    ``active_first`` takes the active price before the list price and needs a brand
    or a description; ``list_first`` takes the list price first and names a row by
    its POS description when the description is empty.  A literal 'NULL' in the
    preferred column drops the row, with no fallback.
    """
    brand, size, expanded, pos = _t("brand_description"), _t("size_description"), \
        _t("expanded_description"), _t("pos_description")
    desc = trimmed(F.when((F.length(size) > 0) & F.lower(expanded).endswith(F.lower(size)),
                          F.substr(expanded, F.lit(1), F.length(expanded) - F.length(size)))
                   .otherwise(expanded))
    price = feed_price(profile)
    if profile == "list_first":
        desc = F.when(expanded != "", desc).otherwise(pos)
        keep = price.isNotNull()
    else:
        keep = price.isNotNull() & ((brand != "") | (expanded != ""))
    return (feed.where(keep)
            .select(F.col("feed_row").cast("bigint"), brand.alias("brand"), desc.alias("description"),
                    size.alias("size"), expanded.alias("expanded"), pos.alias("pos"),
                    B.digits(F.col("upc_code")).alias("upc"), B.digits(F.col("alt_upc_code")).alias("alt_upc"),
                    price.alias("price")))


def feed_drop_counts(feed: DataFrame, profile: str = "active_first") -> DataFrame:
    """Feed rows the cleaner drops, counted by the first failing reason."""
    brand, expanded = _t("brand_description"), _t("expanded_description")
    reason = (F.when(feed_price(profile).isNull(), "bad_price")
              .when((brand == "") & (expanded == ""), "no_brand_or_description"))
    return feed.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()


def quarantine_bad_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Every count-sheet row with the list of reasons it cannot load (empty when valid)."""
    desc, cases, upc, cost = _t("description"), _t("cases_on_hand"), _t("upc"), _t("our_cost")
    signed = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
    reasons = F.array_compact(F.array(
        F.when(desc == "", F.lit("no_description")),
        F.when((cases != "") & ~cases.rlike(signed), F.lit("bad_count")),
        F.when(cases.rlike(signed) & (cases.try_cast("decimal(38,10)") < 0), F.lit("negative_count")),
        F.when((upc != "") & ~upc.rlike("^[0-9]{8,14}$"), F.lit("bad_barcode")),
        F.when((cost != "") & ~cost.rlike(PLAIN_DECIMAL), F.lit("bad_cost")),
    ))
    return sheet.select("sheet_file", F.col("src_row").cast("bigint"),
                        (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


# ----------------------------------------------------------------------------------
# Naming and numbering

def disambiguate_item_names(sheet: DataFrame) -> DataFrame:
    """brand + ' ' + description, with the size appended to every row of a repeated pair.

    The pair counts come from an aggregate joined back (partial counts before the
    shuffle), not a window over the pair, so a repeated pair is never one task.
    """
    rows = sheet.select("sheet_file", F.col("src_row").cast("bigint"), _t("brand").alias("b"),
                        _t("description").alias("d"), _t("size").alias("s"))
    counts = rows.groupBy("b", "d").agg(F.count(F.lit(1)).alias("repeats"))
    base = trimmed(F.concat_ws(" ", "b", "d"))
    name = F.when(F.col("repeats") > 1, trimmed(F.concat_ws(" ", base, F.col("s")))).otherwise(base)
    return rows.join(counts, ["b", "d"]).select("sheet_file", "src_row", name.alias("item_name"), "repeats")


def assign_item_codes(items: DataFrame) -> DataFrame:
    """PREFIX-0001 upward per category prefix, in load (``src_row``) order."""
    pre = items.select("item_code", "src_row",
                       map_value(F.col("item_group"), LOAD_PREFIXES, LOAD_DEFAULT_PREFIX).alias("prefix"))
    numbered = ordinal(pre, ["prefix"], ["src_row", "item_code"])
    return numbered.select("item_code", "prefix", code_number(F.col("prefix"), F.col("n")).alias("new_code"))


def _recode_order(items: DataFrame) -> DataFrame:
    group = F.coalesce(F.col("item_group"), F.lit("General"))
    return items.select(F.col("item_code").alias("old_code"), "item_name", group.alias("_group"),
                        F.lower(F.col("item_name")).alias("_lname"),
                        map_value(group, RECODE_PREFIXES, RECODE_DEFAULT_PREFIX).alias("prefix"))


def recode_items(items: DataFrame) -> DataFrame:
    """Renumber every item by category prefix, then lower-cased name, then old code."""
    numbered = ordinal(_recode_order(items), ["prefix"], ["_group", "_lname", "old_code"])
    new = code_number(F.col("prefix"), F.col("n"))
    return numbered.where(new != F.col("old_code")).select("old_code", new.alias("new_code"), "item_name")


WELL_FORMED_CODE = r"^[A-Z]+-[0-9]{4,}$"


def recode_incremental(items: DataFrame) -> DataFrame:
    """Number only badly formed codes, continuing after each prefix's highest number."""
    code = F.col("item_code")
    good = code.rlike(WELL_FORMED_CODE)
    highest = (items.where(good)
               .groupBy(F.substring_index(code, "-", 1).alias("prefix"))
               .agg(F.max(F.substring_index(code, "-", -1).try_cast("decimal(38,0)")).alias("top")))
    todo = _recode_order(items.where(~good))
    numbered = ordinal(todo, ["prefix"], ["_group", "_lname", "old_code"]).join(highest, "prefix", "left")
    n = F.coalesce(F.col("top"), F.lit(0)) + F.col("n")
    return numbered.select("old_code", F.format_string("%s-%04d", "prefix", n.cast("bigint"))
                           .alias("new_code"))


def missing_brands(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct trimmed sheet brands that equal no trimmed catalogue brand, sorted."""
    sheet_brands = sheet.select(_t("brand").alias("brand")).where(F.col("brand") != "").distinct()
    known = items.select(_t("brand").alias("brand")).distinct()
    return sheet_brands.join(known, "brand", "left_anti").orderBy("brand")


def code_root(code: Column) -> Column:
    """A code up to its first ' (', ' [', ' #' or '-digit', with which every suffix begins.

    Equal codes have equal roots, and a code has the root of the base or barcode it is made
    from, so collisions stay within one root.
    """
    return F.regexp_replace(code, r"(?s)(?: [(\[#]|-[0-9]).*$", "")


_CODE_SCHEMA = "sheet_file string, src_row bigint, item_code string"


def _codes_in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Give the rows of one root their codes, each by what earlier rows have taken."""
    rows = rows.sort_values(["sheet_file", "src_row"], kind="stable")
    taken: set[str] = set()
    uses: Counter[str] = Counter()
    codes = []
    for barcode, base, size in zip(rows["u"], rows["base"], rows["package_size"], strict=True):
        if barcode:
            uses[barcode] += 1
            code = barcode if uses[barcode] == 1 else f"{barcode}-{uses[barcode]}"
        else:
            numbered = (f"{base} #{n}" for n in count(2))
            code = next(c for c in chain([base, f"{base} ({size})", f"{base} [{size}]"], numbered) if c not in taken)
        taken.add(code)
        codes.append(code)
    return rows[["sheet_file", "src_row"]].assign(item_code=codes)


def load_catalog_from_sheet(sheet: DataFrame) -> DataFrame:
    """Catalogue items from raw count-sheet rows, with natural item codes.

    A barcode row's code is the barcode for its first row and barcode-N for the N-th.
    A row without barcode takes the first unused of ``base``, ``base (size)``,
    ``base [size]``, ``base #2``, ``base #3`` ...  Where a code root holds a single
    base and no barcode code, the choices are computed in closed form and in
    parallel: the first row of a base takes ``base``; among the base's later rows,
    the first and second of each size take the round- and square-bracket forms;
    the rest are numbered from 2 in row order.  Roots where different bases (or a
    barcode code) could collide are few and small; their rows are replayed in
    order with the exact rule.
    """
    brand, desc, size, upc = _t("brand"), _t("description"), _t("size"), _t("upc")
    rows = sheet.select("sheet_file", F.col("src_row").cast("bigint"), brand.alias("b"),
                        desc.alias("description"), size.alias("package_size"),
                        _t("items_per_case").alias("items_per_case"), upc.alias("u"),
                        count_value(F.col("cases_on_hand")).alias("cases_on_hand"))
    rows = rows.where(F.col("description") != "").withColumn(
        "base", F.when(F.col("u") != "", F.lit(None).cast("string"))
        .when(F.col("b") != "", F.concat_ws(" - ", "b", "description")).otherwise(F.col("description")))
    rows = rows.withColumn("root", code_root(F.coalesce(F.col("base"), F.col("u"))))
    roots = rows.groupBy("root").agg(F.min("base").alias("lo"), F.max("base").alias("hi"),
                                     F.count_if(F.col("u") != "").alias("barcode_rows"))
    several_bases = F.col("lo") != F.col("hi")
    mixed = roots.where(several_bases | (F.col("lo").isNotNull() & (F.col("barcode_rows") > 0))).select("root")
    order = ["sheet_file", "src_row"]
    simple = rows.join(mixed, "root", "left_anti")
    with_code = ordinal(simple.where(F.col("u") != ""), ["u"], order, "bn").select(
        *rows.columns, F.when(F.col("bn") == 1, F.col("u"))
        .otherwise(F.concat(F.col("u"), F.lit("-"), F.col("bn").cast("string"))).alias("item_code"))
    plain = simple.where(F.col("u") == "")
    first = ordinal(plain, ["base"], order, "k")
    later = ordinal(first.where(F.col("k") > 1), ["base", "package_size"], order, "m")
    spill = ordinal(later.where(F.col("m") > 2), ["base"], order, "f")
    base_codes = first.where(F.col("k") == 1).select(*rows.columns, F.col("base").alias("item_code"))
    size_codes = later.where(F.col("m") <= 2).select(
        *rows.columns,
        F.when(F.col("m") == 1, F.format_string("%s (%s)", "base", "package_size"))
        .otherwise(F.format_string("%s [%s]", "base", "package_size")).alias("item_code"))
    numbered = spill.select(*rows.columns, F.format_string("%s #%d", "base", F.col("f") + 1).alias("item_code"))
    tangled = rows.join(mixed, "root", "left_semi")
    replayed = (tangled.select("root", "sheet_file", "src_row", "u", "base", "package_size")
                .groupBy("root").applyInPandas(_codes_in_order, _CODE_SCHEMA)
                .join(tangled, ["sheet_file", "src_row"]).select(*rows.columns, "item_code"))
    coded = (with_code.unionByName(base_codes).unionByName(size_codes).unionByName(numbered)
             .unionByName(replayed))
    barcode = empty_to_null(F.col("u"))
    return coded.select(
        "item_code",
        F.when(F.col("b") != "", F.concat_ws(" ", "b", "description")).otherwise(F.col("description"))
        .alias("item_name"),
        empty_to_null(F.col("b")).alias("brand"), "description", "package_size", "items_per_case",
        barcode.alias("barcode"), F.when(barcode.isNotNull(), B.barcode_type(barcode)).alias("barcode_type"),
        "cases_on_hand", "sheet_file", "src_row",
        classify(F.lower(F.col("description"))).alias("item_group"))


def sheet_rejects(sheet: DataFrame) -> DataFrame:
    """Count-sheet rows the catalogue load rejects, with the reason."""
    return (sheet.where(_t("description") == "")
            .select("sheet_file", F.col("src_row").cast("bigint"), F.lit("no_description").alias("reason")))


def resolve_barcode_conflicts(new_items: DataFrame, items: DataFrame) -> DataFrame:
    """New items keep their barcode only when no catalogue item or earlier new item has it."""
    taken = items.select(F.explode("barcodes").alias("barcode")).distinct()
    withb = new_items.where(F.col("barcode").isNotNull())
    numbered = ordinal(withb.select("item_code", "barcode", "sheet_file", "src_row"), ["barcode"],
                       ["sheet_file", "src_row"], "k")
    flagged = numbered.join(taken.withColumn("_in_catalog", F.lit(True)), "barcode", "left")
    dropped = (F.col("k") > 1) | F.col("_in_catalog").isNotNull()
    return flagged.select("item_code", "barcode", F.when(~dropped, F.col("barcode")).alias("kept_barcode"),
                          dropped.alias("dropped"))


def resume_missing_items(new_items: DataFrame, items: DataFrame) -> DataFrame:
    """Wanted catalogue rows whose item code is not loaded yet."""
    return (new_items.select("item_code", "sheet_file", "src_row")
            .join(items.select("item_code"), "item_code", "left_anti"))


def backfill_zero_prices(items: DataFrame, prices: DataFrame, price_list: str = "Standard Selling") -> DataFrame:
    """A zero USD selling price for every item missing from ``price_list``."""
    priced = prices.where(F.col("price_list") == price_list).select("item_code")
    return (items.select("item_code").join(priced, "item_code", "left_anti")
            .select("item_code", F.lit(price_list).alias("price_list"),
                    F.lit(0).cast(DEC).alias("price_list_rate"), F.lit("USD").alias("currency"),
                    F.lit(True).alias("selling")))


def price_rows_to_add(missing: DataFrame, as_of: dt.datetime = dt.datetime(2026, 6, 30)) -> DataFrame:
    """The backfilled rows in the price table's shape, keyed by a name derived from the item."""
    return missing.select(F.substr(F.sha2(F.concat(F.lit("zero-price:"), "item_code"), 256), F.lit(1), F.lit(16))
                          .alias("name"), "item_code", "price_list", "price_list_rate", "currency",
                          F.lit("Nos").alias("uom"), "selling", F.lit(as_of).cast("timestamp_ntz").alias("modified"))


def build_item_master_from_workbook(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Workbook profile of the catalogue load.

    Names are disambiguated (size added to repeated brand and description pairs),
    categories come from the brand + description rules, codes are numbered per
    category prefix in sheet order, a barcode already in the catalogue or on an
    earlier row is dropped, and the standard rate is the sheet cost.
    """
    rows = conform_stock_sheet(sheet)
    names = disambiguate_item_names(sheet).select("sheet_file", "src_row", "item_name")
    group = classify(F.lower(F.concat(F.col("brand"), F.lit(" "), F.col("description"))))
    typed = rows.join(names, ["sheet_file", "src_row"]).withColumn("item_group", group) \
        .withColumn("prefix", map_value(F.col("item_group"), LOAD_PREFIXES, LOAD_DEFAULT_PREFIX))
    coded = ordinal(typed, ["prefix"], ["sheet_file", "src_row"], "n")
    taken = items.select(F.explode("barcodes").alias("upc")).distinct().withColumn("_catalog", F.lit(True))
    first_use = ordinal(coded.where(F.col("upc").isNotNull()).select("sheet_file", "src_row", "upc"),
                        ["upc"], ["sheet_file", "src_row"], "k").select("sheet_file", "src_row", "k")
    j = coded.join(first_use, ["sheet_file", "src_row"], "left").join(taken, "upc", "left")
    keep = F.col("upc").isNotNull() & (F.col("k") == 1) & F.col("_catalog").isNull()
    return j.select(code_number(F.col("prefix"), F.col("n")).alias("item_code"), "item_name",
                    empty_to_null(F.col("brand")).alias("brand"), "description", "item_group",
                    F.col("size").alias("package_size"), F.col("pack").alias("items_per_case"),
                    F.col("cases").cast("bigint").alias("cases_on_hand"), F.col("cost").alias("standard_rate"),
                    F.when(keep, F.col("upc")).alias("barcode"), "sheet_file", "src_row")


def sync_pos_menu(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Products of the cleaned price feed that the catalogue lacks, each created or rejected with a reason.

    A product is known when a variant of one of its barcodes is a variant of any item's.  New
    codes are POS- and the barcode; one that is taken gets the next free number after it.
    """
    products = keep_one(feed.withColumn("key", B.without_leading_zeros(F.col("upc"))).where(F.col("key") != ""), ["key"], [F.col("feed_row")])
    owned = items.select(F.explode("barcodes").alias("b")).select(F.explode(B.variants(B.digits(F.col("b")))).alias("variant"))
    known = (products.select("feed_row", F.explode(F.array_distinct(F.concat(B.variants(F.col("upc")), B.variants(F.col("alt_upc"))))).alias("variant"))
             .join(owned, "variant", "left_semi").select("feed_row").distinct())
    name = trimmed(F.concat("brand", F.lit(" "), "description"))
    lacking = products.join(known, "feed_row", "left_anti").withColumn("item_name", name).withColumn("name_key", alnum_key("item_name"))
    first = lacking.where(F.col("name_key") != "").groupBy("name_key").agg(F.min("feed_row").alias("first_row"))
    taken_names = items.select(alnum_key("item_name").alias("name_key")).distinct().withColumn("name_taken", F.lit(True))
    code = F.concat(F.lit("POS-"), F.when(F.length("key") < 4, F.lpad("key", 4, "0")).otherwise(F.col("key")))
    item_code = F.col("item_code")
    taken_codes = (items.where(item_code.rlike("^POS-[0-9]+(-[0-9]{1,9})?$"))
                   .groupBy(F.regexp_extract(item_code, "^POS-[0-9]+", 0).alias("code"))
                   .agg(F.max(F.coalesce(F.regexp_extract(item_code, "^POS-[0-9]+-([0-9]+)$", 1).try_cast("long"), F.lit(1))).alias("last_number")))
    outcome = (F.when(F.col("name_key") == "", "no_name")
               .when(F.col("name_taken") | (F.col("first_row") < F.col("feed_row")), "duplicate_name").otherwise("created"))
    free = F.when(F.col("last_number").isNull(), F.col("code")).otherwise(F.concat("code", F.lit("-"), F.col("last_number") + 1))
    return (lacking.join(first, "name_key", "left").join(taken_names, "name_key", "left")
            .withColumn("code", code).join(taken_codes, "code", "left").withColumn("outcome", outcome)
            .select("feed_row", F.when(F.col("outcome") == "created", free).alias("item_code"), "item_name", "brand",
                    F.col("size").alias("package_size"), F.col("upc").alias("barcode"), F.col("price").alias("standard_rate"), "outcome"))


def menu_items(synced: DataFrame, items: DataFrame) -> DataFrame:
    """The created products of :func:`sync_pos_menu` as stock items, loaded after all others."""
    last = items.agg(F.coalesce(F.max("src_row"), F.lit(0)).alias("last_row"))
    # One row joins to all: the last load row of the catalogue.
    return synced.where(F.col("outcome") == "created").join(F.broadcast(last)).select(
        "item_code", "item_name", F.col("item_name").alias("description"), empty_to_null(F.col("brand")).alias("brand"),
        F.lit("General").alias("item_group"), F.lit("Nos").alias("stock_uom"), "package_size", "standard_rate",
        F.lit(True).alias("is_stock_item"), F.lit(False).alias("disabled"), (F.col("last_row") + F.col("feed_row")).alias("src_row"),
        F.array("barcode").alias("barcodes"))
