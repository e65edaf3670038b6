"""Keyed generation of PII surrogates using DataFrame expressions.

A surrogate depends only on the key, the entity's kind and value, and the attempt number, so it is
deterministic across tasks and cannot be reversed without the key. Query plans end up in logs, so
the key and anything derived from it are passed as rows of small tables, never as literals.
"""

import hmac
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    isnull,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from roadbeat.llm.pii_patterns import GIVEN_NAMES, HAN_FAMILY, HAN_FEMALE, HAN_MALE
from roadbeat.workspace import iterate

# Candidates grow by one character every this many attempts, in case a format runs out of values.
ATTEMPTS_PER_LENGTH = 8

_ENTITIES_PER_FILE = 500_000

# Each replacement character is sampled from the first alphabet whose pattern matches the original.
_ALPHABETS = (
    ("[aeiou]", "aeiou"),
    ("[a-z]", "bcdfghjklmnpqrstvwxz"),
    (r"\p{IsLatin}", "áäéèíóöü"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسشصعفقكلمنه"),
    (r"\p{IsHebrew}", "בגדהזחטכלמנספקרשת"),
    (r"\p{IsDevanagari}", "कगचजटडतदनपबमयरलवसह"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてと"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテト"),
    (r"\p{IsHangul}", "강김나민박서수영윤은이정준지최현"),
    *(
        (f"[{characters}]", characters)
        for characters in (HAN_FAMILY, HAN_FEMALE, HAN_MALE)
    ),
    (r"\p{IsHan}", "丁中伟刘华吴周孙张文明李林王芳赵陈黄"),
    (r"\p{L}", string.ascii_lowercase),
)
# A consonant-vowel template for each script whose generated names alternate between the two.
_FALLBACK_SYLLABLES = {
    r"\p{IsLatin}": "ba",
    r"\p{IsCyrillic}": "ба",
    r"\p{IsGreek}": "βα",
}
# Gender-specific suffixes of Russian and Greek family names.
_GENDERED_ENDING = "(?<=..)(ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου|η)$"


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Within a kind, surrogates are unique and never equal a real value. An entity retries in the next
    iteration if its candidate is already in use or collides with the candidate of a smaller value.
    Known given names are the exception: they are permuted within their script and gender. Other
    names get a pronounceable surrogate with a suffix matching their most frequent ``gender``.
    """
    spark = entities.sparkSession
    given_names = _permute_given_names(key)
    key_table = _create_redacted_table(spark, [(key,)], "key")
    name_lookup = (("name", *pair) for pair in given_names.items())
    name_lookup = _create_redacted_table(
        spark, name_lookup, "kind", "value", "surrogate"
    )
    is_name = col("kind") == "name"
    entity_columns = ("kind", "value", "gender")
    file_count = entities.count() // _ENTITIES_PER_FILE + 1

    def assign_pending(state: DataFrame, attempt: int) -> DataFrame:
        seed = concat_ws("\n", key_table.scalar(), "kind", lit(str(attempt)), "value")
        pending = state.filter("surrogate IS NULL").withColumn(
            "digest", sha2(seed, 256)
        )
        candidate = _generate_candidate(attempt // ATTEMPTS_PER_LENGTH).alias("claimed")
        # A row with a null claimant marks a value already in use and blocks any equal candidate.
        in_use = state.select(
            "kind", explode(array("value", "surrogate")).alias("claimed")
        )
        candidates = pending.select("kind", candidate, col("value").alias("claimant"))
        candidates = candidates.unionByName(in_use.dropna(), allowMissingColumns=True)
        is_given_name = is_name & col("claimed").isin(list(given_names))
        accepted = (
            candidates.groupBy("kind", "claimed")
            .agg(
                F.min("claimant").alias("value"),
                count_if(isnull("claimant")).alias("uses"),
            )
            .filter((col("uses") == 0) & ~is_given_name)
        )
        surrogate = coalesce("surrogate", "claimed").alias("surrogate")
        joined = state.join(accepted, ["kind", "value"], "left")
        return joined.select(*entity_columns, surrogate).coalesce(file_count)

    gender_score = F.sum(
        when(col("gender") == "female", 1).when(col("gender") == "male", -1)
    )
    gender = (
        when(gender_score > 0, "female").when(gender_score < 0, "male").alias("gender")
    )
    distinct_entities = entities.groupBy("kind", "value").agg(gender)
    initial_state = distinct_entities.join(
        broadcast(name_lookup), ["kind", "value"], "left"
    )
    return iterate(
        initial_state, assign_pending, while_any=isnull("surrogate"), label="surrogates"
    )


def _create_redacted_table(
    spark: SparkSession, rows: Iterable[Sequence[str]], *column_names: str
) -> DataFrame:
    """Create a small inline table of strings; query plans show only its column names."""
    encoded_rows = (
        ", ".join(f"string(X'{text.encode().hex()}')" for text in row) for row in rows
    )
    return spark.sql("VALUES " + ", ".join(f"({row})" for row in encoded_rows)).toDF(
        *column_names
    )


def _permute_given_names(key: str) -> dict[str, str]:
    """Map each given name to the next of the same script and gender, in a keyed cyclic order."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        hashed = (
            (hmac.digest(key.encode(), n.encode(), "sha256"), n) for n in names.split()
        )
        ordered_names = [name.lower() for _, name in sorted(hashed)]
        mapping.update(zip(ordered_names, ordered_names[1:] + ordered_names[:1]))
    return mapping


def _generate_candidate(extra_characters: int) -> Column:
    """Generate a candidate surrogate for the ``kind`` and ``value`` columns, seeded by ``digest``."""
    kind, value = col("kind"), col("value")
    is_hex = kind.isin("secret", "ipv6") & value.rlike(r"\A[0-9a-fA-F:]+\z")
    is_latin = value.rlike(r"\A\p{IsLatin}")
    suffix = (
        when(kind == "email", regexp_extract(value, r"(\.[^.]+)\z", 1))
        .when(is_latin & (col("gender") == "female"), "a")
        .when(is_latin & (col("gender") == "male"), "o")
        .when(kind == "name", regexp_extract(value, _GENDERED_ENDING, 1))
        .otherwise("")
    )
    padded = concat(repeat(left(value, lit(1)), extra_characters), value)
    stem = left(padded, length(padded) - length(suffix))
    stem = when(kind == "name", _generate_pronounceable_stem(stem)).otherwise(stem)
    scrambled = concat(_scramble(stem, is_hex), suffix)
    return (
        when(kind == "ipv4", _generate_ipv4_address(padded))
        .when(kind == "card", _generate_card_number(value, scrambled))
        .when(kind == "iban", _generate_iban(value, scrambled))
        .otherwise(scrambled)
    )


def _draw_random_int(index: Column, upper_bound: Column | int) -> Column:
    return pmod(xxhash64("digest", index), upper_bound).cast("int")


def _generate_pronounceable_stem(stem: Column) -> Column:
    """Alternate consonants and vowels, ending in a consonant and preserving length and script."""

    def get_template_letter(character: Column, index: Column) -> Column:
        syllables = (
            when(character.rlike(script), syllable)
            for script, syllable in _FALLBACK_SYLLABLES.items()
        )
        return coalesce(substr(coalesce(*syllables), index % 2 + 1, lit(1)), character)

    return array_join(
        reverse(transform(reverse(split(stem, "")), get_template_letter)), ""
    )


def _scramble(text: Column, is_hex: Column) -> Column:
    """Randomise digits and letters, preserving case, script, vowel positions and punctuation."""

    def substitute_character(character: Column, index: Column) -> Column:
        is_uppercase = character.rlike(r"\p{Lu}")
        alphabet = when(character.rlike(r"\p{N}"), string.digits)
        alphabet = alphabet.when(is_hex & (character != ":"), "abcdef")
        for pattern, letters in _ALPHABETS:
            alphabet = alphabet.when(character.rlike(f"(?iu){pattern}"), letters)
        replacement = substr(
            alphabet, _draw_random_int(index, length(alphabet)) + 1, lit(1)
        )
        return coalesce(
            when(is_uppercase, upper(replacement)).otherwise(replacement), character
        )

    return array_join(transform(split(text, ""), substitute_character), "")


def _generate_ipv4_address(value: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as ``value``."""

    def generate_octet(octet: Column, index: Column) -> Column:
        digit_count = length(octet)
        return (
            when(digit_count == 1, _draw_random_int(index, 9) + 1)
            .when(digit_count == 2, _draw_random_int(index, 90) + 10)
            .when(digit_count == 3, _draw_random_int(index, 155) + 100)
            .otherwise(_draw_random_int(index, 10**9))
            .cast("string")
        )

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _luhn_sum(number: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(number), ""), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda total, term: total + term)


def _generate_card_number(value: Column, scrambled: Column) -> Column:
    """Generate a same-network card number that is Luhn-valid if and only if ``value`` is."""
    payload = concat(left(value, lit(1)), substr(scrambled, lit(3)))
    check_digit = pmod(_luhn_sum(value) - _luhn_sum(concat(payload, lit("0"))), lit(10))
    return concat(payload, check_digit.cast("string"))


def _generate_iban(value: Column, scrambled: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(value, lit(2))
    account = substr(scrambled, lit(5))

    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
