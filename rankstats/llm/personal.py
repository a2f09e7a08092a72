"""Personal data: pattern matches, and terms that give a protected entity away.

Four kinds of entities are found by pattern: e-mail addresses, IPv4 addresses, payment card numbers that pass the Luhn
check, and international phone numbers. Removing only these can leave words beside them that reveal them just as well.
So the information that a term carries about an entity is estimated from the whole corpus: the pointwise mutual
information of the two occurring in one document, as a share of the entity's own information content. One document
proves nothing, since all its rare words go with the entity; nor do copies of it. So a term must occur with the entity in
different documents, and one of its joint occurrences is put down to chance, which asks more of rare entities. A term
whose share reaches the threshold is generalised to a mark in the documents that hold the entity.

Everything runs as Spark SQL functions. Null texts count as empty and hold nothing. Repeated rows are treated alike;
rows without an id are searched for patterns only. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.llm.words import saved

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kinds in order. A look-behind lets a pattern start only where a run of its characters starts, or where the match
#: before ended, so that long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A quick test that every text with a match of the kind passes.
HINTS = {
    "email": lambda t: t.contains("@"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]++\.[0-9]"),
    "card": lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){11}"),
    "phone": lambda t: t.contains("+"),
}
SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"
TERM_RANK = len(PATTERNS)
#: Characters of the pieces that a text is cut into before parts of it are replaced.
CHUNK = 1024


def _luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    digit = lambda i: digits.substr(F.length(digits) - i, F.lit(1)).cast("int")
    part = lambda i: F.when(i % 2 == 1, digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)).otherwise(digit(i))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + part(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times and computes it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each element, it and all before it joined (such as sums), in passes that each double their reach."""

    def passes(own: Column) -> Column:
        reach = lambda k: F.pow(F.lit(2), k).cast("int")
        more = lambda done, k: F.transform(done, lambda v, i: F.when(i >= reach(k), join(v, F.get(done, i - reach(k)))).otherwise(v))
        return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(own) + F.lit(1))).cast("int")), own, more)

    return _bound(values, passes)


def _find(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Spans of a pattern's leftmost matches that are valid, counted in characters."""

    def spans(matches: Column) -> Column:
        lengths = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
        of = lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), match.alias("value")
        )
        found = F.zip_with(matches, _running(lengths, lambda a, b: a + b), of)
        return F.filter(found, lambda s: s["value"].isNotNull() & _valid(kind, s["value"])).cast(f"array<{SPAN}>")

    return _bound(F.regexp_extract_all(text, pattern, F.lit(0)), spans)


def _covered(spans: Column) -> Column:
    """For each span, where the spans up to it end."""
    return _running(F.transform(spans, lambda s: s["end"]), F.greatest)


def apart(spans: Column) -> Column:
    """The spans, in their order, that start behind the end of all before them."""
    clear = lambda own, ends: F.filter(own, lambda s, i: s["start"] >= F.coalesce(F.get(ends, i - 1), F.lit(0)))
    return _bound(spans, lambda own: _bound(_covered(own), lambda ends: clear(own, ends)))


def pattern_spans(text: Column) -> Column:
    """All entities in a text, by start and then in the order of the kinds."""
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(HINTS[k](text), _find(text, F.lit(p), k, i)).otherwise(none) for i, (k, p) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= 3))


def _shingles(text: Column, words: int = 5) -> Column:
    """Hashes of a text's runs of words, with shorter ones at its end."""
    runs = lambda own: F.array_distinct(F.transform(own, lambda _, i: F.xxhash64(F.slice(own, i + 1, words))))
    return _bound(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), runs)


def revealing_terms(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least_share: float = 0.8, alike: float = 0.8, near: int = 60) -> DataFrame:
    """(id, terms) of the documents that hold an entity which terms anywhere in them disclose.

    A term counts if it occurs with the entity in at least two different documents and carries at least ``least_share``
    of the entity's information. Documents with the same ``near`` characters on both sides of an entity count as copies,
    and an entity's documents tell nothing if they share ``alike`` or more of their five-word shingles on average.
    """
    body = F.coalesce(text, F.lit(""))
    spans = documents.select(F.col(doc_id).alias("_id"), body.alias("_text"), pattern_spans(body).alias("_spans")).filter(F.size("_spans") > 0)
    around = lambda s: F.concat_ws(" ", F.col("_text").substr(F.greatest(s["start"] - near, F.lit(0)) + 1, F.least(s["start"], F.lit(near))), F.col("_text").substr(s["end"] + 1, F.lit(near)))
    mention = lambda s: F.struct(s["value"].alias("entity"), F.xxhash64(around(s)).alias("context"))
    parts = F.array_distinct(F.transform("_spans", mention)).alias("_mentions"), _words(F.col("_text")).alias("_words"), _shingles(F.col("_text")).alias("_shingles")
    same = F.sha2("_text", 256).alias("_same")
    holders = saved(spans.filter(F.col("_id").isNotNull()).select("_id", F.monotonically_increasing_id().alias("_row"), same, *parts), "entity-documents")
    held = holders.select("_id", "_row", F.explode("_mentions.entity").alias("entity")).distinct()
    # Equal texts are read once and counted as often as they occur.
    texts = holders.groupBy("_same").agg(F.min("_row").alias("_row"), F.count("*").alias("n")).drop("_same")
    mentions = texts.join(holders, "_row").select("_row", "n", F.explode("_mentions").alias("m")).select("_row", "n", "m.*")
    # Copies around the entity are named by their first document. All of them count, since they may differ elsewhere.
    firsts = mentions.groupBy("entity", "context").agg(F.min("_row").alias("first"))
    copies = mentions.join(firsts, ["entity", "context"]).groupBy("entity", "_row", "n").agg(F.min("first").alias("first"))
    sizes = copies.groupBy("entity", "first").agg(F.sum("n").alias("n_copies"))
    repeated = sizes.groupBy("entity").agg(F.count("*").alias("n_first")).filter("n_first > 1")
    copies = saved(copies.join(sizes, ["entity", "first"]).join(repeated, "entity"), "entity-copies")
    # How many of each document's copies hold a shingle gives the share that two different documents have in common on average.
    shingles = copies.join(holders, "_row").select("entity", "n_first", "first", "n_copies", "n", F.explode("_shingles").alias("shingle"))
    shingles = shingles.groupBy("entity", "n_first", "first", "n_copies", "shingle").agg((F.sum("n") / F.col("n_copies")).alias("p"))
    shingles = shingles.groupBy("entity", "n_first", "shingle").agg(F.sum("p").alias("k"), F.sum(F.col("p") * F.col("p")).alias("own"))
    common = F.sum(F.col("k") * F.col("k") - F.col("own")) / (F.sum("k") * (F.col("n_first") - 1))
    telling = shingles.groupBy("entity", "n_first").agg(common.alias("common")).filter(F.col("common") < alike).select("entity")
    words = copies.join(telling, "entity").join(holders, "_row").select("entity", "first", "n", F.explode("_words").alias("term"))
    pairs = words.filter(~F.contains(F.lower("entity"), F.col("term"))).groupBy("entity", "term", "first").agg(F.sum("n").alias("n"))
    pairs = pairs.groupBy("entity", "term").agg(F.count("*").alias("n_different"), F.sum("n").alias("n_both")).filter("n_different > 1")
    frequency = documents.select(F.explode(_words(body)).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    entities = held.groupBy("entity").agg(F.count("*").alias("n_entity"))
    total = F.lit(float(documents.count()))
    information = F.log(total / F.col("n_entity"))
    shared = F.log((F.col("n_both") - 1) * total / (F.col("n_term") * F.col("n_entity")))
    candidates = saved(pairs, "entity-terms").join(entities, "entity").join(frequency, "term")
    by_entity = candidates.filter((information > 0) & (shared >= least_share * information)).select("entity", "term")
    return saved(held.join(by_entity, "entity").groupBy(F.col("_id").alias(doc_id)).agg(F.array_sort(F.collect_set("term")).alias("terms")), "revealing-terms")


def with_spans(documents: DataFrame, terms: DataFrame, column: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with a column of all spans: pattern matches, and as kind ``term`` the revealing terms outside them."""
    body = F.coalesce(documents[text], F.lit(""))
    named = terms.select(F.col(doc_id).alias("_term_id"), F.col("terms").alias("_terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    more = F.when(F.col("_terms").isNotNull(), _find(body, pattern, "term", TERM_RANK)).otherwise(F.array().cast(f"array<{SPAN}>"))
    spans = _bound(F.array_sort(F.concat(pattern_spans(body), more)), _without_hidden_terms)
    return documents.join(named, documents[doc_id] == F.col("_term_id"), "left").select(*(documents[c] for c in documents.columns), spans.alias(column))


def _without_hidden_terms(spans: Column) -> Column:
    """Sorted spans without the terms that overlap a pattern match, which lie before or behind it in this order."""
    base = lambda s: s["rank"] < TERM_RANK
    ends = _running(F.transform(spans, lambda s: F.when(base(s), s["end"]).otherwise(0)), F.greatest)
    starts = F.transform(F.reverse(spans), lambda s: F.when(base(s), s["start"]).otherwise(2**31 - 1))
    free = lambda s, i, before, behind: (s["start"] >= F.get(before, i)) & (s["end"] <= F.get(behind, i))
    clear = lambda before, behind: F.filter(spans, lambda s, i: base(s) | free(s, i, before, behind))
    return F.when(
        F.exists(spans, lambda s: ~base(s)), _bound(ends, lambda before: _bound(F.reverse(_running(starts, F.least)), lambda behind: clear(before, behind)))
    ).otherwise(spans)


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap share the first one's mark.

    The text is cut into chunks once, since reaching a place in a long text takes the longer the farther in it lies.
    """

    def between(chunks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
        whole = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        ends = F.get(chunks, first).substr(start % CHUNK + 1, F.lit(CHUNK)), F.coalesce(F.get(chunks, last), F.lit("")).substr(F.lit(1), end % CHUNK)
        near = F.coalesce(F.get(chunks, first), F.lit("")).substr(start % CHUNK + 1, end - start)
        return F.when(first == last, near).otherwise(F.concat(ends[0], whole, ends[1]))

    def join(own: Column, chunks: Column, covered: Column) -> Column:
        before = lambda i: F.coalesce(F.get(covered, i - 1), F.lit(0))
        mark = lambda s, i: F.concat(between(chunks, before(i), s["start"]), F.lit("["), s["kind"], F.lit("]"))
        parts = F.transform(own, lambda s, i: F.when(s["start"] >= before(i), mark(s, i)).otherwise(""))
        return F.concat(F.array_join(parts, ""), between(chunks, F.get(covered, F.size(covered) - 1), F.length(text)))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    changed = _bound(spans, lambda own: _bound(chunks, lambda cut: _bound(_covered(own), lambda covered: join(own, cut, covered))))
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def counted(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data and revealing terms masked in their text; all other columns stay."""
    marked = with_spans(documents, revealing_terms(documents, doc_id, text), "_personal_spans", doc_id, text)
    return marked.withColumn(text, masked(F.col(text), F.col("_personal_spans"))).drop("_personal_spans")
