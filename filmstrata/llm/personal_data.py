"""Find and hide personal data, and the terms that give it away. Uses built-in functions only.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers. Hiding those is not
enough if a name or a street beside them identifies the same person. So the corpus is asked how much each
term reveals, after the C-sanitisation of Sánchez and Batet (2016). For a random place in the corpus, let ``c``
be that it is near a given entity, and ``t`` that it holds a given term. Then

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

is the share of the entity's information that the term gives away: 1 if it stands nowhere else. The same is asked
for a random text and what it holds, which links a name in a heading to an address in the signature.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.llm.frames import (
    extract_substrings,
    coalesce_text,
    split_by_bloom_filter,
    write_scratch_table,
)
from filmstrata.operators.joins import fan_out_join, lookup_join, prefilter_by_keys

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, replacement: string>>"
)
_STEM_LENGTH = 3
_REDACTION_MARKER = "[removed]"
_SHINGLE_TERMS = 3
_SKETCH_HASHES = 128
_NEAR_DUPLICATE_THRESHOLD = 0.5


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    from_right = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    doubled = F.transform(from_right, lambda digit, place: digit * (1 + place % 2))
    luhn_sum = F.aggregate(
        doubled,
        F.lit(0),
        lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
    )
    return F.when(F.length(_extract_digits(value)) <= 19, luhn_sum % 10 == 0).otherwise(
        False
    )


@dataclass(frozen=True)
class _Detector:
    pattern: str
    is_valid: Callable[[Column], Column]
    entity: Callable[[Column], Column]


# The look-behinds and possessive repeats change no match. They keep the search linear and the stack flat.
_DETECTORS = {
    "email": _Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    "ip": _Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address, F.lower
    ),
    "card": _Detector(
        r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number, _extract_digits
    ),
    "phone": _Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        _extract_digits,
    ),
}
ENTITY_KINDS = tuple(_DETECTORS)


def _may_contain_entity(text: Column) -> Column:
    """A quick test that every text with a valid match passes."""
    return text.contains("@") | text.rlike(
        r"[0-9][\x20().-]*+[0-9][\x20().-]*+[0-9][\x20().-]*+[0-9]"
    )


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _stem(term: Column) -> Column:
    """The generalisation of a term: its first letters. Short terms have none."""
    return F.when(
        F.length(term) > _STEM_LENGTH,
        F.concat(F.left(term, F.lit(_STEM_LENGTH)), F.lit("*")),
    )


def _matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """A row for each match of each pattern, with its place in code points and the text up to its neighbours."""

    def of_kind(kind: str) -> DataFrame:
        split = texts.select(
            "row_id",
            F.split("text", patterns[kind]).alias("before"),
            F.regexp_extract_all("text", F.lit(patterns[kind]), 0).alias("value"),
        )
        zipped = F.arrays_zip(
            "before", "value", F.slice("before", 2, F.size("before")).alias("after")
        )
        matches = split.select("row_id", F.posexplode(zipped).alias("place", "match"))
        return matches.select(
            "row_id", F.lit(kind).alias("kind"), "place", "match.*"
        ).dropna(subset="value")

    so_far = (
        Window.partitionBy("row_id", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        reduce(DataFrame.union, map(of_kind, patterns))
        .withColumn("end", F.sum(F.length("before") + F.length("value")).over(so_far))
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _find_mentions(texts: DataFrame, context_terms: int) -> DataFrame:
    """The valid matches, each with the entity that it names and the terms around it."""
    kind, value = F.col("kind"), F.col("value")
    is_valid = F.coalesce(
        *(
            F.when(kind == name, found.is_valid(value))
            for name, found in _DETECTORS.items()
        )
    )
    entity = F.coalesce(
        *(
            F.when(kind == name, found.entity(value))
            for name, found in _DETECTORS.items()
        )
    )
    nearest = [
        F.slice(terms, 1, context_terms)
        for terms in (F.reverse(_extract_terms("before")), _extract_terms("after"))
    ]
    matches = _matches(
        texts, {name: found.pattern for name, found in _DETECTORS.items()}
    ).where(is_valid)
    return matches.select(
        "row_id",
        "kind",
        "start",
        "end",
        entity.alias("entity"),
        F.concat(*nearest).alias("context"),
    )


def _compute_sketches(texts: DataFrame) -> DataFrame:
    """For each ``text_hash`` the smallest hashes of its runs of terms, most of which its near copies share."""
    terms = texts.select("text_hash", _extract_terms(F.lower("text")).alias("terms"))
    shifted = (
        F.slice("terms", 1 + shift, F.size("terms")) for shift in range(_SHINGLE_TERMS)
    )
    hashes = F.array_distinct(
        F.transform(F.arrays_zip(*shifted), lambda shingle: F.xxhash64(shingle))
    )
    sketch = F.slice(F.sort_array(hashes), 1, _SKETCH_HASHES)
    return terms.select("text_hash", sketch.alias("sketch")).dropDuplicates(
        ["text_hash"]
    )


def _find_confirmed_forms(evidence: DataFrame, texts: DataFrame) -> DataFrame:
    """The forms seen with their entity in a text that is no exact or near copy of the ``first`` such text."""
    sketches = write_scratch_table(_compute_sketches(texts), "sketches").rows
    pairs = evidence.where(F.col("text_hash") != F.col("first")).groupBy(
        "text_hash", "first"
    )
    pairs = write_scratch_table(
        pairs.agg(F.collect_set("form").alias("forms")), "text_pairs"
    ).rows
    compared = lookup_join(pairs, sketches, "text_hash")
    compared = lookup_join(
        compared, sketches.toDF("first", "other"), "first", skew=pairs
    )
    either = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, _SKETCH_HASHES)
    both = F.array_intersect(either, F.array_intersect("sketch", "other"))
    independent = compared.where(
        F.size(both) < _NEAR_DUPLICATE_THRESHOLD * F.size(either)
    )
    return independent.select(F.explode("forms").alias("form"))


def _find_disclosing_pairs(
    sightings: DataFrame,
    priors: DataFrame,
    counts: DataFrame,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """The (entity, form) pairs among the ``sightings`` that disclose too much, each with its ``first`` text.

    ``counts`` adds up to how often each form is seen in the whole corpus.
    """
    texts = [
        F.count_distinct("text_hash").alias("texts"),
        F.min("text_hash").alias("first"),
    ]
    together = sightings.groupBy("entity", "form").agg(
        F.sum("count").alias("together"), *texts
    )
    together = write_scratch_table(
        together.where(F.col("texts") >= min_texts), "co_occurrences"
    ).rows
    anywhere = (
        prefilter_by_keys(counts, together, "form")
        .groupBy("form")
        .agg(F.sum("count").alias("anywhere"))
    )
    pairs = lookup_join(
        lookup_join(together, priors, "entity"), anywhere, "form", skew=together
    )
    posterior = F.least(F.col("together") / F.col("anywhere"), F.lit(1.0))
    disclosure = F.when(F.col("prior") < 1, 1 - F.ln(posterior) / F.ln("prior"))
    return write_scratch_table(
        pairs.where(disclosure > max_disclosure).select("entity", "form", "first"),
        "revealing_pairs",
    ).rows


def _compute_window_statistics(
    corpus: DataFrame, mentions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sightings, priors and counts by place: a form is seen with the entities that it stands near."""
    term = F.col("term")
    both_forms = F.explode(F.array_compact(F.array(term, _stem(term)))).alias("form")
    every_term = corpus.select(F.explode(_extract_terms("text")).alias("term"))
    counts = write_scratch_table(
        every_term.groupBy(F.lower(term).alias("term")).count(), "term_counts"
    ).rows
    total = counts.agg(F.sum("count")).first()[0] or 1
    near = mentions.select(
        "entity", "text_hash", F.explode(F.transform("context", F.lower)).alias("term")
    )
    sightings = near.select("entity", "text_hash", both_forms, F.lit(1).alias("count"))
    priors = mentions.groupBy("entity").agg(
        (F.sum(F.size("context")) / total).alias("prior")
    )
    return sightings, priors, counts.select(both_forms, "count")


def _extract_distinct_forms(texts: DataFrame, *kept: str) -> DataFrame:
    """A row for each different term and stem of each text."""
    terms = texts.select(
        *kept,
        F.transform(F.array_distinct(_extract_terms("text")), F.lower).alias("terms")
    )
    forms = F.array_union("terms", F.transform("terms", _stem))
    return terms.select(*kept, F.explode(forms).alias("form")).dropna(subset="form")


def _compute_text_statistics(
    corpus: DataFrame, entity_texts: DataFrame, mentions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sightings, priors and counts by text: a form is seen with every recurring entity of its text, however far.

    Entities that are in just the same texts have the same statistics, so one of them stands for all. That keeps
    a long list of addresses from being paired with each of its words.
    """
    held = mentions.groupBy("entity", "text_hash").agg(
        F.count_distinct("row_id").alias("count")
    )
    held = write_scratch_table(held, "entities_by_text").rows
    signature = F.struct(
        F.bit_xor("text_hash"), F.bit_xor(F.xxhash64("text_hash"))
    ).alias("signature")
    prior = (F.sum("count") / max(corpus.count(), 1)).alias("prior")
    recurring = (
        held.groupBy("entity")
        .agg(signature, prior, F.count("*").alias("texts"))
        .where("texts > 1")
    )
    priors = recurring.groupBy("signature").agg(
        F.min("entity").alias("entity"), F.min("prior").alias("prior")
    )
    priors = write_scratch_table(priors.drop("signature"), "text_priors").rows
    held = write_scratch_table(
        lookup_join(held, priors, "entity", "semi"), "recurring_entities"
    ).rows
    forms = _extract_distinct_forms(
        lookup_join(entity_texts, held.select("text_hash").distinct(), "text_hash"),
        "text_hash",
    )
    sightings = write_scratch_table(
        fan_out_join(forms, held, "text_hash"), "text_sightings"
    ).rows
    return (
        sightings,
        priors,
        _extract_distinct_forms(corpus).withColumn("count", F.lit(1)),
    )


def _find_disclosing_terms(
    corpus: DataFrame,
    with_entity: DataFrame,
    mentions: DataFrame,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """(term, replacement, is_confirmed) for the terms that disclose too much of some entity."""
    term, pair = F.col("term"), ["entity", "form"]
    entity_texts = write_scratch_table(
        with_entity.select("text_hash", "text").distinct(), "entity_texts"
    ).rows
    near, priors, counts = _compute_window_statistics(corpus, mentions)
    near_pairs = _find_disclosing_pairs(near, priors, counts, max_disclosure, min_texts)
    far, priors, counts = _compute_text_statistics(corpus, entity_texts, mentions)
    far_pairs = _find_disclosing_pairs(
        far, priors, counts, max_disclosure, max(min_texts, 2)
    )

    evidence = lookup_join(near, near_pairs, pair).unionByName(
        lookup_join(far, far_pairs, pair)
    )
    confirmed = _find_confirmed_forms(evidence, entity_texts)
    forms = near_pairs.select("form", F.lit(False).alias("is_confirmed")).union(
        confirmed.select("form", F.lit(True))
    )
    risky = write_scratch_table(
        forms.groupBy("form").agg(F.max("is_confirmed").alias("is_confirmed")),
        "revealing_forms",
    ).rows

    terms = (
        risky.where(~F.col("form").endswith("*"))
        .withColumnRenamed("form", "term")
        .withColumn("form", _stem(term))
    )
    stems = lookup_join(
        terms, risky.select("form", F.lit(True).alias("is_risky")), "form", "left"
    )
    safe_stem = F.when(F.col("is_risky").isNull(), F.col("form"))
    return stems.select(
        "term",
        F.coalesce(safe_stem, F.lit(_REDACTION_MARKER)).alias("replacement"),
        "is_confirmed",
    )


def _find_texts_containing(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """The ``text_hash`` of every text with one of the ``terms``. Only those need the costlier search for places."""
    every_term = corpus.select(
        "text_hash", F.explode(_extract_terms("text")).alias("term")
    ).withColumn("term", F.lower("term"))
    return (
        lookup_join(every_term, terms.select("term"), "term", "semi")
        .select("text_hash")
        .distinct()
    )


def _find_term_spans(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """Where the revealing terms stand."""
    located = _matches(texts, {TERM_KIND: _TERM_PATTERN})
    located = located.select(
        "row_id", "kind", "start", "end", F.lower("value").alias("term")
    )
    unlocated = texts.select(F.explode(_extract_terms(F.lower("text"))).alias("term"))
    return lookup_join(
        located, revealing.select("term", "replacement"), "term", skew=unlocated
    ).drop("term")


def _redact_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text with its spans, and with their replacements put in. Overlapping spans hide all that they cover.

    A term inside an entity is hidden with it, and must not leave its first letters behind.
    """
    is_term = F.col("kind") == TERM_KIND
    in_order = Window.partitionBy("row_id").orderBy("start", is_term, "end", "kind")
    hidden_before = F.max("end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("shown_from", F.coalesce(hidden_before, F.lit(0)))
    spans = spans.where(~is_term | (F.col("end") > F.col("shown_from")))
    edit = F.struct(
        "shown_from", F.struct("start", "end", "kind", "replacement").alias("span")
    )
    edits = spans.groupBy("row_id").agg(
        F.sort_array(F.collect_list(edit)).alias("edits"), F.max("end").alias("last")
    )

    gaps = F.transform(
        "edits",
        lambda edit: F.struct(
            edit.shown_from.alias("start"), edit.span.start.alias("end")
        ),
    )
    pieces = F.zip_with(
        extract_substrings("text", gaps),
        "edits",
        lambda shown, edit: F.concat(shown, edit.span.replacement),
    )
    rewritten = F.concat(F.array_join(pieces, ""), F.substr("text", F.col("last") + 1))
    return texts.join(edits, "row_id", "left").select(
        "doc_id",
        F.when(F.col("edits").isNull(), F.col("text"))
        .otherwise(rewritten)
        .alias("text"),
        F.coalesce("edits.span", F.array().cast(_SPANS_SCHEMA)).alias("spans"),
    )


def sanitise(
    documents: DataFrame,
    *,
    max_disclosure: float = 0.9,
    context_terms: int = 8,
    min_texts: int = 1
) -> DataFrame:
    """For each row of (doc_id, text): ``doc_id``, the sanitised ``text`` and the ``spans`` that were hidden.

    A span has a ``start`` and an ``end`` in code points of the input, a ``kind`` and a ``replacement``.
    Entities are the leftmost matches of each kind that pass its check, and become ``[email]`` and so on.

    Near an entity are the ``context_terms`` terms on each side, up to the next match of its pattern. A term
    is revealing if it is near one entity in ``min_texts`` different texts and its disclosure is above
    ``max_disclosure``. It is cut to its first letters if those reveal no entity, and removed otherwise.

    Every text is searched. A revealing term is confirmed once it goes with the same entity in two texts that are
    not copies, which is that they share under half of their runs of three terms. It is then hidden everywhere,
    also where no entity is written. Any rare word can stand beside an entity once, so an unconfirmed term is hidden
    only in the texts that hold an entity. Most people are named only once, so by default one text is evidence
    enough for that, at the price of some harmless rare words.

    Disclosure is also measured over whole texts, at any distance from the entity. Within a single text that cannot
    tell a name from any other rare word, so a term found only this way counts once it is confirmed.

    A null text counts as empty, and long ones are searched whole. Each row gets its own result, also if it
    is repeated or has no id. Other columns are ignored, and no rows give no rows.
    """
    corpus = documents.select("doc_id", coalesce_text("text").alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    is_suspect = _may_contain_entity(F.col("text"))
    numbered = corpus.where(is_suspect).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    suspects = write_scratch_table(numbered, "suspects").rows
    mentions = _find_mentions(suspects, context_terms).join(
        suspects.select("row_id", "text_hash"), "row_id"
    )
    mentions = write_scratch_table(mentions, "mentions").rows
    with_entity = suspects.join(mentions, "row_id", "semi")
    revealing = _find_disclosing_terms(
        corpus, with_entity, mentions, max_disclosure, min_texts
    )
    revealing = write_scratch_table(revealing, "revealing_terms").rows

    confirmed = revealing.where("is_confirmed")
    hits = write_scratch_table(
        _find_texts_containing(corpus, confirmed), "revealing_texts"
    ).rows
    others, untouched = split_by_bloom_filter(
        corpus.where(~is_suspect), hits, "text_hash"
    )
    # Negative numbers keep these rows apart from the suspects.
    others = write_scratch_table(
        others.withColumn("row_id", -1 - F.monotonically_increasing_id()), "other_texts"
    ).rows
    texts = suspects.unionByName(others)
    without_entity = lookup_join(texts, hits, "text_hash", "semi").join(
        mentions, "row_id", "anti"
    )

    label = F.concat(F.lit("["), "kind", F.lit("]"))
    entity_spans = mentions.select(
        "row_id", "kind", "start", "end", label.alias("replacement")
    )
    term_spans = _find_term_spans(with_entity, revealing).unionByName(
        _find_term_spans(without_entity, confirmed)
    )
    untouched = untouched.select(
        "doc_id", "text", F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return _redact_spans(texts, entity_spans.unionByName(term_spans)).unionByName(
        untouched
    )
