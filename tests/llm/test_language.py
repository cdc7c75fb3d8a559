import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderflow.llm.language import (
    filter_by_language,
    identify_language,
    fit_language_profiles,
)
from orderflow.llm.plans import language_identification
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "forth": ["abc", "def", "ghi"],
    "back": ["cba", "fed", "ihg"],
    "greek": ["λο", "γος", "και"],
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(5)
    ]
    return fit_language_profiles(
        make_documents(
            spark, [*rows, (9, "unlabelled text", None), (9, "12345", "digits")]
        )
    )


def test_prototype_is_normalized_weighted_sum_of_trigram_hypervectors(
    spark, monkeypatch
):
    monkeypatch.setattr("orderflow.llm.language._CHARACTERS_PER_STEP", 1000)

    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(hashlib.shake_128(letter.encode()).digest(8), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    text = generate_text(
        1, 4000, [chr(code_point) for code_point in range(0x430, 0x450)]
    )
    trigram_counts = Counter(
        f" {word} "[i : i + 3] for word in text.split() for i in range(len(word))
    )
    weighted_sum = sum(
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0) * count**0.5
        for (a, b, c), count in trigram_counts.items()
    )
    fitted_profiles = fit_language_profiles(
        make_documents(spark, [(1, text.upper().replace(" ", ", "), "xx")]),
        dimensions=64,
    )
    assert fitted_profiles.prototypes[0] == pytest.approx(
        weighted_sum / np.linalg.norm(weighted_sum), abs=1e-4
    )


def test_distinguishes_languages_with_same_alphabet(spark, profiles):
    rows = [
        (seed, generate_text(seed, 3, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(50, 70)
    ]
    assert profiles.languages == sorted(LANGUAGES)
    assert (
        identify_language(make_documents(spark, rows), profiles)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_prediction_uses_full_text_not_prefix(spark, profiles):
    text = f"{generate_text(1, 2000, LANGUAGES['forth'])} {generate_text(2, 50_000, LANGUAGES['back'])}"
    assert (
        identify_language(make_documents(spark, [(1, text)]), profiles)
        .first()
        .lang_pred
        == "back"
    )


def test_filter_drops_unselected_unknown_and_missing_languages(spark, profiles):
    texts = [
        generate_text(1, 9, LANGUAGES["forth"]),
        generate_text(1, 9, LANGUAGES["greek"]),
        "漢字 かな 交じり文",
        "42",
        None,
    ]
    docs_df = make_documents(spark, list(enumerate(texts)))
    assert sorted(
        row.doc_id for row in filter_by_language(docs_df, profiles).collect()
    ) == [0, 1]
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, profiles, wanted=["greek"]).collect()
    ] == [1]


def test_edge_case_documents_are_undetermined_only_without_letters(odd_docs):
    fitted_profiles = fit_language_profiles(odd_docs)
    predictions_df = identify_language(odd_docs, fitted_profiles)
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred == ("en" if has_letter else "und")
            and 0 <= row.score <= has_letter
        )
    assert_columns_preserved(predictions_df, replaced=("score",))
    assert_columns_preserved(filter_by_language(odd_docs, fitted_profiles))


def test_handles_empty_training_set_and_empty_input(spark, no_docs, profiles):
    empty_profiles = fit_language_profiles(no_docs)
    docs_df = make_documents(spark, [(1, "some text")])
    assert identify_language(docs_df, empty_profiles).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert filter_by_language(docs_df, empty_profiles).count() == 1
    assert identify_language(no_docs, profiles).collect() == []


def test_plan_is_accurate_on_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    rows = language_identification(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
