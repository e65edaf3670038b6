"""PII pseudonymisation using only DataFrame expressions.

Email addresses, phone, card, account and social security numbers, IP addresses, secrets and person
names are replaced with surrogates of the same kind, script and format, so the text stays natural.
The mapping from entity to surrogate is one-to-one across the corpus, regardless of spacing or
capitalisation. Documents without PII are never shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from roadbeat.llm.pii_patterns import (
    TITLED_NAME_BY_GENDER,
    END,
    HAN_NAME,
    IDENTIFIER,
    IDENTIFIER_HINT,
    NAME_WORD,
    PERSON,
    RULES,
    START,
)
from roadbeat.llm.surrogates import assign_surrogates
from roadbeat.operators.joins import null_safe_join
from roadbeat.workspace import materialize, run_pipeline

# Kinds of number whose grouping separators are ignored when comparing values.
_GROUPED_KINDS = ("phone", "card", "iban", "ssn")
_SPANS = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>"


def replace_personal_data(
    docs: DataFrame,
    key: str,
    spans_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, keeping all rows and columns of ``docs``.

    ``key`` determines the surrogates and must stay secret; it never appears in a query plan. Names
    are detected by a title or a common given or family name. Each word of a detected name is then
    replaced throughout that document, including upper-case occurrences and adjacent pairs in lower
    case. Texts are scanned in full regardless of length. Texts without PII, including null and
    empty ones, are unchanged. Duplicate rows are preserved, and empty input gives empty output.

    ``spans_column`` is set to the ``start``, ``end`` and ``kind`` of each surrogate, as zero-based
    code point offsets. ``length_column`` is set to the new length where the text has changed.

    Only the rewritten documents remain in the shared folder. Intermediate tables containing raw
    PII are deleted before returning, even on failure.
    """
    text_matches = docs["text"].rlike
    has_name = text_matches(PERSON) | text_matches(HAN_NAME)
    has_pii = coalesce(
        text_matches(IDENTIFIER_HINT) & text_matches(IDENTIFIER) | has_name, lit(False)
    )
    unchanged_docs = docs.filter(~has_pii)
    if spans_column:
        unchanged_docs = unchanged_docs.withColumn(spans_column, array().cast(_SPANS))

    segments = zip_with(
        "kept",
        col("edits.new"),
        lambda retained, replacement: concat_ws("", retained, replacement),
    )
    text = array_join(segments, "")
    updates = {"text": text} | ({length_column: length(text)} if length_column else {})
    if spans_column:
        updates[spans_column] = transform("edits", lambda edit: edit.dropFields("new"))
    columns = [
        updates.get(name, col("row")[name]).alias(name)
        for name in unchanged_docs.columns
    ]
    rewrite = partial(_compute_edits, key=key, columns=columns)
    return unchanged_docs.union(
        run_pipeline(docs.filter(has_pii), [("pseudonymised", rewrite)])
    )


def _compute_edits(docs: DataFrame, key: str, columns: list[Column]) -> DataFrame:
    """Build each document's ``row``, ``kept`` text and sorted ``edits``, and select ``columns``."""
    split_docs = materialize(_split_at_mentions(docs), "personal-data")
    mentions = split_docs.select(
        "number", posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.select("number", "place", "mention.*")
    with_surrogates = null_safe_join(
        mentions, assign_surrogates(mentions, key), ["kind", "value"]
    )

    replacements = with_surrogates.select(
        "number", "place", "kind", "before", _write().alias("new")
    )
    running_window = Window.partitionBy("number").orderBy("place")
    end = F.sum(col("before") + length("new")).over(running_window)
    with_offsets = replacements.withColumn("end", end).withColumn(
        "start", col("end") - length("new")
    )
    edit = struct("start", "end", "kind", "new")
    edits = with_offsets.groupBy("number").agg(
        sort_array(collect_list(edit)).alias("edits")
    )
    return split_docs.join(edits, "number").select(*columns)


def _build_name_patterns(words: Column) -> Column:
    """Build patterns matching name words as written, in upper case, or as lower-case pairs."""

    def build_lowercase_pair_pattern(word: Column, next_word: Column) -> Column:
        first, second = lower(word), lower(next_word)
        pattern = format_string(
            f"%1$s(?= %2$s{END})|(?<={START}%1$s )%2$s", first, second
        )
        return when(next_word.isNotNull(), pattern)

    pair_patterns = zip_with(
        words, F.slice(words, 2, size(words)), build_lowercase_pair_pattern
    )
    return array_distinct(
        concat(words, transform(words, lambda word: upper(word)), pair_patterns)
    )


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with a unique ``number``, ``mentions`` and surrounding ``kept`` text."""
    person_names = array_join(
        array_distinct(regexp_extract_all("text", lit(PERSON), 1)), " "
    )
    words = regexp_extract_all(person_names, lit(NAME_WORD), 0).alias("words")
    rows = docs.select(
        struct("*").withField("text", lit("")).alias("row"), "text", words
    )
    has_names = size("words") > 0
    base_pattern = f"{IDENTIFIER}|{HAN_NAME}"
    name_pattern = array_join(_build_name_patterns(col("words")), "|")
    combined_pattern = concat(
        lit(f"{base_pattern}|{START}(?:"), name_pattern, lit(f"){END}")
    )
    pattern = when(has_names, combined_pattern).otherwise(base_pattern)
    split_docs = rows.select(
        "row",
        split("text", pattern).alias("gaps"),
        transform(regexp_extract_all("text", pattern, 0), _classify).alias("found"),
        *(
            when(has_names, regexp_extract_all("text", lit(titled_pattern), 1)).alias(
                gender
            )
            for gender, titled_pattern in TITLED_NAME_BY_GENDER.items()
        ),
    )
    retained_text = zip_with(
        "gaps", col("found.lead"), lambda gap, prefix: concat_ws("", gap, prefix)
    )
    return split_docs.withColumn("kept", retained_text).select(
        monotonically_increasing_id().alias("number"),
        "row",
        "kept",
        transform(
            "found",
            lambda mention, index: _normalize_mention(mention, get("kept", index)),
        ).alias("mentions"),
    )


def _classify(match: Column) -> Column:
    """Tag a match with its ``kind`` and prefix (``lead``); default to a name if no rule matches."""

    def build_mention(kind: str, prefix: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), prefix.alias("lead"), match.alias("match")
        )

    cases = []
    for kind, prefix, value in RULES:
        anchored_pattern = rf"\A({prefix})(?:{value})\z"
        cases.append(
            when(
                match.rlike(anchored_pattern),
                build_mention(kind, regexp_extract(match, anchored_pattern, 1)),
            )
        )
    return coalesce(*cases, build_mention("name", lit("")))


def _normalize_mention(mention: Column, preceding_text: Column) -> Column:
    """Return a struct with the mention's original text (``spelled``) and normalised ``value``."""
    kind = mention["kind"]
    original = substr(mention["match"], length(mention["lead"]) + 1)
    value = (
        when(kind.isin(*_GROUPED_KINDS), regexp_replace(original, "[^0-9A-Z]", ""))
        .when(kind == "secret", original)
        .otherwise(lower(original))
    )
    genders = (
        when(array_contains(gender, original), gender)
        for gender in TITLED_NAME_BY_GENDER
    )
    return struct(
        kind.alias("kind"),
        coalesce(*genders).alias("gender"),
        original.alias("spelled"),
        value.alias("value"),
        length(preceding_text).alias("before"),
    )


def _write() -> Column:
    """Format ``surrogate`` with the separators and capitalisation of the original (``spelled``)."""
    original = col("spelled")
    surrogate = col("surrogate")

    def substitute_character(character: Column, index: Column) -> Column:
        offset = regexp_count(left(original, index), lit("[0-9A-Z]"))
        replacement = substr(surrogate, offset + 1, lit(1))
        return when(character.rlike("[0-9A-Z]"), replacement).otherwise(character)

    with_separators = array_join(
        transform(split(original, ""), substitute_character), ""
    )
    capitalised = concat(upper(left(surrogate, lit(1))), substr(surrogate, lit(2)))
    return (
        when(
            col("kind").isin(*_GROUPED_KINDS),
            concat(with_separators, substr(surrogate, length("value") + 1)),
        )
        .when((col("kind") == "secret") | ~original.rlike(r"\p{Lu}"), surrogate)
        .when(~original.rlike(r"\p{Ll}"), upper(surrogate))
        .when(original.rlike(r"\A\p{Lu}"), capitalised)
        .otherwise(surrogate)
    )
