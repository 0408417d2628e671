"""Edge-case tests for the cleaning, value parsing and text expressions."""

import unicodedata
from datetime import date
from random import Random

import pytest
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer

from leasemill.functions import cleaning, text, values
from leasemill.plans.warehouse.tables import extract_amenities
from leasemill.presets import STOP_WORDS
from tests.helpers import evaluate, table

CASES = {
    cleaning.first_integer: {
        "50.8 m2": 50,
        "m2": 2,
        "WC": None,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "٣": None,
    },
    cleaning.strict_integer: {
        " -12\n": -12,
        "+7": 7,
        "1.234": None,
        "12 lượt": None,
        "": None,
        "9" * 10: None,
    },
    cleaning.scaled_amount: {
        "3.5 Triệu": 3_000_000,
        "2148 Triệu": 2_148_000_000,
        "Thỏa thuận": None,
    },
    cleaning.title_case: {
        " đỗ  xuân\x1fHỢP ": "Đỗ Xuân Hợp",
        "12A/3b ba-ĐÌNH": "12a/3b Ba-đình",
        "": "",
    },
    values.stated_rent: {
        " 3,5 TRIỆU /tháng": 3_500_000,
        "999999.999 tỷ": 999_999_999_000_000,
        "4.500.000 đ": 4_500_000,
        "1234567 nghìn": None,
        "300 USD": None,
    },
    values.counter_value: {" 1.234 ": 1234, "1234567890": None, "12 lượt": None},
    values.absolute_date: {
        "29/2/2024": date(2024, 2, 29),
        "29/02/2023": None,
        "1/1/1899": None,
        "x": None,
    },
    values.days_ago: {"Hôm nay": 0, "Hôm qua": 1, "12 ngày trước": 12, "hôm qua": None},
    text.fold_accents: {
        "ĐƯỜNG Ổi": "duong oi",
        unicodedata.normalize("NFD", "Quận"): "quan",
    },
    text.tokenize: {
        "A  b\r\nc ": ["a", "", "b", "", "c"],
        "  a": ["", "", "a"],
        "": [""],
        " \t": [],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = CASES[function] | {None: None}
    assert evaluate(spark, function("value"), cases) == list(cases.values())


def test_terms_are_stripped_in_order_and_trimmed_only_on_request(spark):
    wards = ["Phường Xã Đàn", "XPhườngã 1", "phường 1"]
    assert evaluate(spark, cleaning.strip_terms("value", ["Phường", "Xã"]), wards) == [
        "  Đàn",
        " 1",
        "phường 1",
    ]
    assert evaluate(
        spark, cleaning.strip_terms("value", ["Phường"], trim=True), wards[:1]
    ) == ["Xã Đàn"]


def test_extract_amenities(spark):
    cases = {
        "Nhà có nội thất, máy lạnh và WiFi": ["máy lạnh", "nội thất", "wifi"],
        "wifi mạnh": [],
        "có wifi và tủ": [],
        "nhà có sân rộng": [],
        "đẹp,có sân để xe": ["có sân"],
        "đừng ngần ngại": ["gần"],
        "máy và lạnh rất mới": ["máy lạnh"],
        "máy  lạnh mới": [],
        "không có wifi wifi đâu": ["wifi"],
        None: [],
    }
    assert evaluate(spark, extract_amenities("value"), cases) == list(cases.values())


@pytest.fixture(scope="module")
def texts(spark):
    rng = Random(1)
    fragments = [
        " ",
        " ",
        " ",
        "\t",
        "\n",
        "\x0b",
        " ",
        "a",
        "B",
        "VÀ",
        "có",
        "İ",
        "Σ",
        ",",
    ]
    return table(
        spark,
        "text string",
        [("".join(rng.choices(fragments, k=rng.randrange(12))),) for _ in range(1_000)],
    )


@pytest.mark.parametrize("n", [1, 2, 3])
def test_tokens_and_ngrams_match_spark_ml(texts, n):
    ml_df = Tokenizer(inputCol="text", outputCol="words").transform(texts)
    ml_df = StopWordsRemover(
        inputCol="words", outputCol="kept", stopWords=list(STOP_WORDS)
    ).transform(ml_df)
    ml_df = NGram(n=n, inputCol="kept", outputCol="grams").transform(ml_df)
    actual_ngrams = text.ngrams(
        text.remove_stop_words(text.tokenize("text"), STOP_WORDS), n
    )
    assert ml_df.filter(~actual_ngrams.eqNullSafe(ml_df.grams)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 3])
def test_joined_token_search_matches_per_ngram_search(texts, n):
    keywords = ["A", "a b", " b", "a  b", "a b a", " a b ", ", "]
    tokens = text.tokenize("text")
    naive = text.match_keywords(text.ngrams(tokens, n), keywords)
    optimized = text.keywords_in_ngrams(tokens, keywords, n)
    pairs = texts.select(naive, optimized).collect()
    assert any(expected for expected, _ in pairs)
    assert all(expected == actual for expected, actual in pairs)


def test_normalize_nfc_matches_unicodedata(spark):
    # Synthetic mixes of letters, combining marks in any order, Hangul jamo, and symbols NFC replaces or must preserve.
    rng = Random(5)
    chars = "aeuUđ 😀\0\u0301\u0302\u031b\u0323\u0344\u0958\u1100\u1161\u11a8\u1ead\u212b\ufb01²"
    texts = [None, "", "null", *("".join(rng.choices(chars, k=12)) for _ in range(300))]
    expected = [value and unicodedata.normalize("NFC", value) for value in texts]
    assert evaluate(spark, text.normalize_nfc("value"), texts) == expected
