"""Tests for tokenizers, stemmers and the analysis chain."""

import json
import random
from functools import partial
from unicodedata import normalize

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexloom.functions.language_stems import stem_by_language
from lexloom.functions.porter import stem_word
from lexloom.functions.suffix_rules import LANGUAGES
from lexloom.functions.tokens import pattern_tokens
from lexloom.operators.analysis import (
    Analyzer,
    Crop,
    DropWords,
    Plugin,
    Stem,
    StemLanguage,
    WholeValue,
    Words,
    field_mask,
    term_stage,
)
from lexloom.plans.vocabulary import stem_by_language_rules, stem_multilingual_texts
from tests.brute import text
from tests.odd_tables import write_tables
from tests.support import sorted_rows

# For each language, the forms of a few words. Forms of one word must share a stem, and different words must not.
WORD_FORMS = {
    "da": [
        "hund hunden hunde hundene hundens",
        "kærlighed kærligheden kærlig",
        "bil biler bilerne",
    ],
    "de": [
        "haus hauses häuser häusern",
        "straße straßen",
        "bedeutung bedeutungen bedeuten",
        "ergebnis ergebnisse",
    ],
    "en": ["connect connected connection connections", "pony ponies"],
    "es": [
        "cantar cantaba cantaron cantando cantándole",
        "niño niña niños",
        "organización organizaciones",
    ],
    "fi": [
        "talo talossa talosta talolla taloon talot talossani",
        "kirja kirjan kirjassa kirjat",
    ],
    "fr": [
        "chanter chantait chanteront chanté chantées",
        "cheval chevaux",
        "national nationale nationales",
    ],
    "hu": ["ház házban házak házakban házzal házam", "alma almát almák almában"],
    "it": [
        "parlare parlava parlato parlando parliamo",
        "ragazzo ragazzi ragazze",
        "amico amiche",
    ],
    "nl": [
        "boek boeken",
        "lichamelijk lichamelijke",
        "mogelijkheid mogelijkheden",
        "maan manen",
        "kat katten",
    ],
    "no": ["hest hesten hester hestene hestens", "bil bilen biler"],
    "pt": [
        "falar falava falaram falando falou",
        "menino menina meninos",
        "organização organizações",
    ],
    "ro": ["copac copacul copacului copacii copacilor", "lucrare lucrează lucram"],
    "ru": [
        "книга книги книгу книгами книгах",
        "красивый красивая красивыми",
        "читать читает читали",
    ],
    "sv": [
        "flicka flickor flickorna flickornas",
        "klok kloka klokare klokast klokheten",
    ],
    "tr": [
        "kitap kitaplar kitabı kitaplarımız kitaplardan",
        "ev evde evler evlerimizden",
    ],
}

# Regular inflections of each language; '-' is the bare root.
REGULAR_ENDINGS = {
    "da": "- e en ende ens er erne es et",
    "de": "- e em en end er es ung ungen",
    "en": "- ed ing s",
    "es": "a aba ado an ando ar as o os",
    "fi": "a aksi alla alle alta an assa asta at",
    "fr": "- aient ait e er es ez s é ée",
    "hu": "- ba ból hoz nak nál ok ot ra",
    "it": "a ando ano are ato ava e i o",
    "nl": "- e en end ing ingen s",
    "no": "- e en ene ens er het heten",
    "pt": "a ado am ar as ava o os ou",
    "ro": "- a e ele elor i ilor ul ului ă",
    "ru": "- а ами ая ов ого ое ом у ый ыми",
    "sv": "- a ade ande ar arna at en ens",
    "tr": "- da dan lar larda lardan ları",
}


def analyze_texts(spark, analyzer, *texts):
    df = spark.createDataFrame(enumerate(texts), "id int, text string").select(
        "id", analyzer.terms(F.col("text"))
    )
    return [terms for _, terms in sorted(df.collect())]


@pytest.mark.parametrize(
    ("tokenizer", "expected"),
    [
        (Words(), ["aaaa", "2024", "caf", "a", "b", "tag"]),
        (Words("unicode"), ["aaaa", "2024", "café", "a", "b", "tag"]),
        (Words("social"), ["aaaa", "2024", "café", "a/b", "tag"]),
        (Words(max_length=3, lowercase=False), ["caf", "A", "b", "tag"]),
        (WholeValue(), ["aaaa aaaA 2024 12345 café A/b #tag"]),
    ],
)
def test_tokenizers(spark, tokenizer, expected):
    assert analyze_texts(
        spark, Analyzer(tokenizer), "aaaa aaaA 2024 12345 café A/b #tag", "", None
    ) == [expected, [], []]


def test_tokenizers_match_brute_force_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"aaAb0017٣é𝐀İΣ@/ .",
        "\N{KELVIN SIGN}",
        "\N{COMBINING TILDE}",
        "aaa",
        "𝐀𝐀𝐀",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    assert analyze_texts(spark, Analyzer(), *texts) == [
        text.words(sample) for sample in texts
    ]
    assert analyze_texts(spark, Analyzer(Words("social")), *texts) == [
        text.unicode_words(sample, also="@/") for sample in texts
    ]


def test_oversized_token_is_dropped_in_linear_time(spark):
    assert analyze_texts(
        spark, Analyzer(), "ab" * 1_000_000 + " fig " + "a" * 1_000_000
    ) == [["fig"]]


def test_porter_stemmer_matches_paper_examples():
    pairs = """caresses:caress ponies:poni cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor
        sing:sing conflated:conflat sized:size hopping:hop falling:fall filing:file happy:happi sky:sky relational:relat
        rational:ration vietnamization:vietnam hopefulness:hope triplicate:triplic adoption:adopt replacement:replac
        probate:probat rate:rate controlling:control roll:roll generalizations:gener oscillators:oscil as:as"""
    expected = dict(pair.split(":") for pair in pairs.split())
    assert {word: stem_word(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("variant", "expected"),
    [
        ("porter", "ga happi adopt o relat"),
        ("weak", "ga happy adoption o relational"),
        ("legacy", "gas happi adop oed relat"),
        ("legacy_weak", "gas happi adoption oed relational"),
    ],
)
def test_stemmer_variants(spark, variant, expected):
    assert analyze_texts(
        spark, Analyzer(stages=[Stem(variant)]), "gas happy adoptions oed relational"
    ) == [expected.split()]


@given(
    st.lists(
        st.sampled_from(
            "a e y b l s t z 7 é ed ing at bl iz ion ness al ful iti ic ies ous ent".split()
        )
    )
)
def test_stemmers_match_brute_force(parts):
    word = "".join(parts)
    for variant in ("porter", "weak", "legacy", "legacy_weak"):
        assert stem_word(word, variant) == text.stem(
            word, "weak" in variant, "legacy" in variant
        )


def test_language_rules_conflate_only_forms_of_same_word(spark):
    assert set(WORD_FORMS) == {"en", *LANGUAGES}
    rows = [
        (lang, forms, form)
        for lang, words in WORD_FORMS.items()
        for forms in words
        for form in forms.split()
    ]
    rows += [("xx", "running", "running"), (None, "häuser", "häuser")]
    words = spark.createDataFrame(rows, "lang string, forms string, form string")
    stems = words.withColumn("stem", stem_by_language(F.col("form"), F.col("lang")))
    stem_groups = (
        stems.groupBy("lang", "forms")
        .agg(F.collect_set("stem").alias("stems"))
        .collect()
    )
    assert [row for row in stem_groups if len(row.stems) > 1] == []
    assert len({(row.lang, row.stems[0]) for row in stem_groups}) == len(stem_groups)
    assert all(
        row.stems == [row.forms] for row in stem_groups if row.lang not in WORD_FORMS
    )


@pytest.mark.parametrize("plan", [stem_by_language_rules, stem_multilingual_texts])
def test_stemming_plans_conflate_word_forms_in_all_languages(spark, tmp_path, plan):
    texts = [
        (i, lang, " ".join(words)) for i, (lang, words) in enumerate(WORD_FORMS.items())
    ]
    tables = {
        "articles": [
            {"doc_id": doc_id, "lang": lang, "body": body}
            for doc_id, lang, body in texts
        ],
        "language_texts": [
            {
                "text_id": text_id,
                "lang": f"{lang.upper()}_XX",
                "body": normalize("NFD", body),
            }
            for text_id, lang, body in texts
        ],
    }
    expected = sorted(
        (lang, len(forms.split()))
        for lang, words in WORD_FORMS.items()
        for forms in words
    )
    assert (
        sorted_rows(plan(spark, write_tables(tmp_path, tables)), "lang", "n_forms")
        == expected
    )


def test_german_stemmer_replaces_every_sharp_s_with_ss(spark):
    analyzer = Analyzer(Words("unicode"), [StemLanguage("de")])
    assert analyze_texts(spark, analyzer, "Großstraße Grossstrasse") == [
        ["grossstrass"] * 2
    ]


def test_language_rules_conflate_regular_inflections_of_random_roots(spark):
    rng, rows = random.Random(6), []
    for lang, endings in REGULAR_ENDINGS.items():
        consonants, vowels, final_consonants = (
            ("бдкмрт", "аоу", "бкп") if lang == "ru" else ("bdkmrt", "aou", "fx")
        )
        roots = {
            "".join(map(rng.choice, [consonants, vowels] * 3 + [final_consonants]))
            for _ in range(60)
        }
        rows += [
            (lang, root, root + ending.strip("-"))
            for root in roots
            for ending in endings.split()
        ]
    words = spark.createDataFrame(rows, "lang string, root string, form string")
    stems = words.withColumn("stem", stem_by_language(F.col("form"), F.col("lang")))
    assert (
        set(REGULAR_ENDINGS) == {"en", *LANGUAGES}
        and stems.filter("stem != root").take(5) == []
    )


def test_stages_run_in_order_and_skip_protected_tokens(spark):
    stages = [
        DropWords(["the", "who", "run"]),
        Stem(),
        term_stage("shout", F.upper),
        Crop(4),
    ]
    analyzer = Analyzer(stages=stages, protected=["who", "nations"])
    assert analyze_texts(
        spark, analyzer, "The WHO running nations generalizations"
    ) == [["who", "RUN", "nations", "GENE"]]


def test_language_stemmer_works_as_analyzer_stage(spark):
    analyzer = Analyzer(Words("unicode"), [DropWords(["die"]), StemLanguage("de")])
    assert analyze_texts(spark, analyzer, "Die Häuser") == [["haus"]]


def test_analyzer_serialization_round_trip(spark):
    hyphen_tokenizer = Plugin("hyphens", partial(pattern_tokens, pattern="[a-z-]+"))
    analyzer = Analyzer(
        hyphen_tokenizer,
        [DropWords({"b", "a"}), Stem("weak"), StemLanguage("fr"), Crop(9)],
        protected=["us"],
    )
    record = json.loads(json.dumps(analyzer.to_record()))
    assert Analyzer.from_record(record, [hyphen_tokenizer]) == analyzer
    assert analyze_texts(
        spark, Analyzer.from_record(record, [hyphen_tokenizer]), "a x-ray"
    ) == [["x-ray"]]
    with pytest.raises(ValueError, match="plug-in 'hyphens'"):
        Analyzer.from_record(record).terms(F.col("text"))


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="named Plugin"):
        Analyzer(stages=[F.reverse]).to_record()
    with pytest.raises(ValueError, match="unknown stemmer"):
        Stem("lovins")


def test_field_mask_assigns_multiple_fields_or_catch_all(spark):
    labels = spark.createDataFrame(
        [("h1", None), ("h2", "PER"), ("p", None), (None, None)],
        "tag string, entity string",
    )
    fields = {"HEADING": ["h1", "h2"], "ELSE": [], "NAME": ["PER"], "TOP": ["h1"]}
    masks = labels.select(field_mask([F.col("tag"), F.col("entity")], fields))
    assert [mask for (mask,) in masks.collect()] == [0b1001, 0b0101, 0b0010, 0b0010]
