"""Finding benchmark items in documents, also where numbers, names or units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.session import checkpoint_root

UNITS = "|".join([
    "mm|cm|dm|km|m|in|ft|yd|mi|inch(?:es)?|foot|feet|yards?|miles?|(?:milli|centi|kilo)?met(?:re|er)s?",
    "mg|kg|g|t|oz|lbs?|ounces?|pounds?|tons?|tonnes?|(?:milli|kilo)?grams?|ml|cl|dl|l|(?:milli)?lit(?:re|er)s?|gallons?|pints?|cups?",
    "ms|s|h|min|mins|hrs?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|decades?",
    "mph|kmh|kph|dollars?|cents?|euros?|pence|yen|rupees?|percent|degrees?|watts?|kw|kwh|volts?|[kmgt]b"])
# A slot word is its kind, marked by a control character, followed by the original value.
_MARK = "\x01"


# Any capitalised word, and only those within a sentence.
_NAMES = r"(?<![\p{L}\p{M}\p{N}])(\p{Lu}\p{Ll}+)"
_INNER_NAMES = r"(?<=[\p{Ll}\p{N},;] )(\p{Lu}\p{Ll}+)"


def slot_words(text: Column, names: str = _NAMES) -> Column:
    """The lower-case words of a text, with typed slots for numbers, units after a number or "how many"
    and names (capitalised words, also at the start of a sentence) that keep their original value."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), _MARK, " ")
    marked = F.regexp_replace(marked, rf"(\p{{N}}|[Hh]ow many)[ -]?(?<=[\p{{N}} -])((?i:{UNITS}))(?:/(h|s))?(?![\p{{L}}\p{{N}}])",
                              f"$1 {_MARK}u$2$3")
    marked = F.regexp_replace(marked, names, f"{_MARK}p$1")
    marked = F.regexp_replace(marked, r"(?<![\p{L}\p{N}.,])(\p{N}+([.,]\p{N}+)*)", f"{_MARK}n$1")
    words = F.split(F.lower(marked), rf"([^\p{{L}}\p{{M}}\p{{N}}{_MARK}.,]|[.,](?!\p{{N}}))+")
    return F.filter(words, lambda w: w != "")


def template_windows(rows: DataFrame, width: int, *kept: str, names: str = _NAMES) -> DataFrame:
    """One row per window of ``width`` template words (texts with fewer words are one window):
    ``id``, the columns ``kept``, ``at`` (its first word) and ``window`` (hash of the template)."""
    words = rows.select("id", *kept, slot_words(F.col("text"), names).alias("words"))
    template = F.transform("words", lambda w: F.when(w.startswith(_MARK), F.substring(w, 1, 2)).otherwise(w))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1))))
    # Words are picked one by one: slice() would copy the whole text for each window.
    windows = F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.xxhash64(*[F.get("template", i + k) for k in range(-1, width - 1)]).alias("window")))
    cut = words.withColumn("template", template)
    return cut.select("id", *kept, F.explode(windows).alias("w")).select("id", *kept, "w.*")


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Template windows of the items (``id, text, form``) in each way that a document may write them: as
    they are, with a capital at the start, with small letters at the start of sentences, and with
    small letters only."""
    capital = items.withColumn("text", F.concat(F.upper(F.substring("text", 1, 1)), F.expr("substring(text, 2)")))
    small = items.withColumn("text", F.lower("text"))
    windows = template_windows(items.union(capital).union(small), width, "form")
    return windows.union(template_windows(items, width, "form", names=_INNER_NAMES))


def _aligned(hits: DataFrame) -> DataFrame:
    """For each window of an item, its place in the document. Of several, the one counts that lies in
    line with most other windows, so that a phrase that also stands elsewhere isn't mixed in."""
    line = Window.partitionBy("doc_id", "item_id", "copy", F.col("doc_at") - F.col("at"))
    best = F.max(F.struct("in_line", "copy", "doc_at", "form")).alias("best")
    return (hits.withColumn("in_line", F.count("*").over(line)).groupBy("doc_id", "item_id", "at").agg(best)
            .select("doc_id", "item_id", "at", "best.*"))


def _rarest(items: DataFrame, hits: DataFrame, coverage: float) -> DataFrame:
    """The windows of each item that a document can't all lack if it covers the item: as many places as
    may be missing and one more, those with the fewest hits in all documents first."""
    counts = hits.groupBy("window").agg(F.count("*").alias("n"))
    places = items.join(counts, "window", "left").select("item_id", "window", F.explode("places").alias("at"), F.coalesce("n", F.lit(0)).alias("n"))
    each = places.groupBy("item_id", "at").agg(F.collect_set("window").alias("windows"), F.sum("n").alias("n"))
    ranked = each.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("n", "at", "windows"))).alias("p"))
    needed = F.ceil(F.size("p") * coverage - 1e-9).cast("int")
    return (ranked.select("item_id", F.explode(F.flatten(F.slice("p", F.lit(1), F.size("p") - needed + 1)["windows"])).alias("window"))
            .distinct())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 5, coverage: float = 0.8,
                      least_plain: int = 6) -> DataFrame:
    """Pairs of a document and a benchmark item whose template it contains.

    Returns ``doc_id, item_id, n_windows`` (template windows of the item),
    ``n_matched``, ``coverage`` (their ratio, at least the parameter), ``n_slots`` (slot values
    of the item that were matched) and ``n_changed`` (those that differ in the document).
    Windows that match in different places of the document, with different values for one place of
    the item, contradict each other: a pair is kept only while the places have one value each for
    the most part, and each name of the item became one other name, wherever it stands. Numbers may
    change from place to place. A text with changed values must share ``least_plain`` plain words with
    the item, as short questions differ from common phrases by their values alone.

    A document that covers an item holds one of the item's rarest windows, so only pairs that do are
    looked at in full, however often the item's other windows occur.

    Texts that are null or have no words match nothing, and a text shorter than a window only
    equals another as a whole. Rows with equal ``doc_id`` count as one document, rows with a
    null ``doc_id`` or ``item_id`` are left out, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    known = benchmark.where("item_id is not null")
    forms = known.select(F.col("item_id").alias("id"), "text", F.xxhash64("text").alias("form"))
    windows = _item_windows(forms, width).withColumnRenamed("id", "item_id")
    sizes = windows.groupBy("item_id").agg(F.countDistinct("at").alias("n_windows"))
    items = windows.groupBy("item_id", "window").agg(
        F.collect_set("at").alias("places"), F.min(F.struct("at", "form")).alias("first"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("copy"))
    hits = (template_windows(texts, width, "copy").join(checked_broadcast(items.select("window").distinct()), "window", "left_semi")
            .select(F.col("id").alias("doc_id"), "copy", F.col("at").alias("doc_at"), "window").checkpoint())
    likely = hits.join(checked_broadcast(_rarest(items, hits, coverage)), "window").select("doc_id", "item_id").distinct()
    found = (likely.join(checked_broadcast(items), "item_id").join(hits, ["doc_id", "window"])
             .groupBy("doc_id", "item_id").agg(
                 F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_matched"),
                 F.collect_set(F.struct("copy", "doc_at", "first.at", "first.form")).alias("hits")))
    covered = (found.join(checked_broadcast(sizes), "item_id")
               .withColumn("coverage", F.col("n_matched") / F.col("n_windows")).where(F.col("coverage") >= coverage).checkpoint())

    # Only the documents found so far are read again for their values.
    places = (_aligned(covered.select("doc_id", "item_id", F.inline("hits")))
              .groupBy("doc_id", "copy", "item_id", "form").agg(F.collect_list(F.struct("at", "doc_at")).alias("places")))
    own = forms.select(F.col("id").alias("item_id"), "form", slot_words(F.col("text")).alias("item_words")).distinct()
    read = (texts.withColumnRenamed("id", "doc_id").join(checked_broadcast(places), ["doc_id", "copy"])
            .join(checked_broadcast(own), ["item_id", "form"]).withColumn("words", slot_words(F.col("text"))))
    values = F.flatten(F.transform("places", lambda p: F.array(*[F.struct(
        (p["at"] + k).alias("place"), F.get("item_words", p["at"] + (k - 1)).alias("original"),
        F.get("words", p["doc_at"] + (k - 1)).alias("value")) for k in range(width)])))
    plain = lambda word: F.regexp_replace(word, f"^{_MARK}.", "")
    pairs = (read.select("doc_id", "item_id", F.filter(values, lambda v: v["original"].isNotNull()).alias("all"))
             .groupBy("doc_id", "item_id").agg(F.array_distinct(F.flatten(F.collect_set("all"))).alias("all"))
             .withColumn("values", F.filter("all", lambda v: v["original"].startswith(_MARK))))
    changed = F.filter("values", lambda v: plain(v["original"]) != plain(v["value"]))
    count = lambda values, field: F.size(F.array_distinct(F.transform(values, lambda v: v[field]))).cast("long")
    names = F.filter("values", lambda v: v["original"].startswith(_MARK + "p"))
    renamed = F.size(F.array_distinct(F.transform(names, lambda v: F.struct(v["original"], v["value"]))))
    shared = F.filter("all", lambda v: ~v["original"].startswith(_MARK) & (v["original"] == v["value"]))
    return (covered.join(pairs, ["doc_id", "item_id"])
            .where((F.size("values") <= 1.5 * count("values", "place")) & (renamed <= 1.5 * count(names, "original")))
            .where((F.size(changed) == 0) | (count(shared, "place") >= least_plain))
            .select("doc_id", "item_id", "n_windows", "n_matched", "coverage", count("values", "original").alias("n_slots"),
                    count(changed, "original").alias("n_changed")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged."""
    leaked = benchmark_matches(docs, benchmark, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")
