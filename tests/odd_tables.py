"""Small input tables that cover edge cases.

All data is synthetic, including the corrupt files and malformed text.
"""

import bz2
import gzip
import lzma
import math
import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lexloom.plans.inputs import SCHEMAS

WORDS = """the the the of of and apple apples banana cherry cherries date dated fig grape kiwi running runs relational
    generalization hopping agreed skies happy nation vision amp who us 2021 x-ray café""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "fig",
    "the of and",
    "kiwi " * 40,
    "aaaa aaaA AAAb 2024 12345 a1b2c3d4 a1b2c3d4e5 "
    + "ab" * 1000
    + " "
    + "ab" * 1000
    + "c",
    "\N{KELVIN SIGN}iwi İstanbul ΟΔΟΣ cafe\N{COMBINING ACUTE ACCENT} ٣٣٤ ٠١٢٣٤ 𝐀𝐀𝐀𝐀 𝐀𝐁 яяяя",
    'A/b #tag @Zor fig&grape <date> "apple\'s" \x07bell\x7f \N{REPLACEMENT CHARACTER} well-known-hyphenated-words --',
    "banana"
    + "x" * 120
    + ". "
    + "cherry and so on, " * 20
    + "end! Short. | \tapple?\n"
    + "No. " * 60
    + "grape",
    " " + "z-" * 70 + ". Second sentence here. ",
    "apple apple banana apple apple apple cherry banana banana the date of fig",
]

EDGE_CASE_PAGES = [
    None,
    "",
    "no tags at all > fig",
    "<DOCHDR>hidden</DOCHDR><TITLE>Red fox</TITLE><p>cat&amp;dog &broken apple&x<b>kiwi</b> &a\nb c",
    "<title lang=en>unclosed <script>a</title>b</SCRIPT >title <style>rest",
    "<title/>no title<titles>neither</title><title>one</title> mid <title>two<title>still</title>after",
    "<![CDATA[ kept ]]> <!-- gone > apple --> a < b <c <p>banana",
    "<aside>no<p>yes</aside>no<h1>head <code> A.b( C ) &lt; Ü </code></h2>more</h1></p><code></code>",
    "<p>a<p>b</p>c</p>d<script><p>inside</script>out<title",
]


def _make_prose(rng, n_words):
    words = [rng.choice(WORDS) for _ in range(n_words)]
    return " ".join(
        rng.choice([word] * 6 + [word.title(), word.upper(), word + ".", word + ","])
        for word in words
    )


def _make_articles(rng):
    docnos = [
        None,
        "",
        "news-1",
        "news-1",
        "NEWS-01",
        "news-10",
        "news-2-7",
        "blog",
        "a b\r\nc",
        "x-" + "9" * 30,
        "-",
    ]
    urls = [
        None,
        "",
        "http://a.example.com/x?y=é z",
        "WWW.EXAMPLE.ORG:80",
        "https://b.test:8o/",
        " http://c.test/~*",
    ]
    bodies = EDGE_CASE_TEXTS + [_make_prose(rng, rng.randint(1, 40)) for _ in range(48)]
    start = datetime(1969, 12, 31, 20, 30, tzinfo=UTC)
    rows = [
        {
            "doc_id": 7 * i - 20,
            "docno": (
                rng.choice(docnos)
                if i % 3 == 0
                else f"{rng.choice(['news', 'blog'])}-{i}"
            ),
            "feed": rng.choice([None, "", "feed", "Feed", "feed "]),
            "source": rng.choice([None, "", "news", "NEWS", "a/b=c"]),
            "lang": rng.choice([None, "", "en", "en", "de", "xx"]),
            "url": rng.choice(urls),
            "title": (
                None
                if i < 4
                else rng.choice(
                    [
                        *EDGE_CASE_TEXTS[:5],
                        EDGE_CASE_TEXTS[8],
                        *[_make_prose(rng, 4)] * 4,
                    ]
                )
            ),
            "body": body,
            "published_at": rng.choice([None, start]),
            "arrived_at": start + timedelta(hours=i % 30),
        }
        for i, body in enumerate(bodies)
    ]
    rng.shuffle(rows)
    return rows


def _make_content(rng):
    def make_token():
        word = rng.choice([*WORDS, ".", "!", "I", "İz", "ΟΔΟΣ", "", None])
        lemma = rng.choice([word, word, "i", "I", "", None])
        return {
            "token": word,
            "lemma": lemma,
            "entity_type": rng.choice([None, None, "PER", "ORG", "LOC", "MISC", "VEH"]),
        }

    def make_sentences():
        return [
            {"tokens": rng.choice([None, *[[make_token() for _ in range(6)]] * 5])}
            for _ in range(rng.randint(0, 3))
        ]

    taggers = rng.sample(["serif", "lingpipecounter", "other"], rng.randint(0, 3))
    text = rng.choice([None, "", " ", *[_make_prose(rng, 5)] * 9])
    return {
        "clean_visible": text,
        "sentences": {name: make_sentences() for name in taggers} or None,
    }


def make_item(rng):
    timestamps = [
        "2021-03-08T10:15:00Z",
        "2021-03-08T11:59:59.999999Z",
        "1969-12-31T22:30:00.5Z",
        "2021-02-30T00:00:00Z",
    ]
    timestamps += [
        "2021-03-08T24:00:00Z",
        "2021-03-08 10:15:00",
        "2021-03-08T10:15:00.1234567Z",
        "2021-03-08T10:15:00Z\n",
        None,
    ]
    return {
        "stream_id": rng.choice([None, "1-a", "2-b"]),
        "doc_id": rng.choice([None, "", *"abcdefg", "h" * 300]),
        "schost": rng.choice([None, "http://a.example", "𝐀" * 501]),
        "source": rng.choice([None, "news", "News"]),
        "stream_time": (
            {"zulu_timestamp": rng.choice(timestamps)} if rng.random() < 0.9 else None
        ),
        "body": _make_content(rng) if rng.random() < 0.9 else None,
        "other_content": rng.choice(
            [None, {"anchor": _make_content(rng)}, *[{"title": _make_content(rng)}] * 3]
        ),
    }


def _make_stream_items(rng):
    items = [make_item(rng) | {"item_no": 3 * i} for i in range(40)]
    sentences_with_nulls = {
        "serif": None,
        "lingpipecounter": [
            None,
            {"tokens": [None, {"token": "Fig", "entity_type": "LOC"}]},
        ],
    }
    items[0] |= {
        "doc_id": "z",
        "body": {"clean_visible": "x", "sentences": sentences_with_nulls},
        "other_content": {"title": None},
    }
    return rng.sample(items + items[:6], 46)


def _encode(value):
    """Return the Thrift (wire type, bytes) for a value. Dicts encode as structs (integer keys) or maps (string keys)."""
    if isinstance(value, str):
        return 11, struct.pack(">i", len(value.encode())) + value.encode()
    if isinstance(value, (int, float)):
        return (
            (8, struct.pack(">i", value))
            if isinstance(value, int)
            else (4, struct.pack(">d", value))
        )
    if isinstance(value, list):
        return 15, struct.pack(">bi", 12, len(value)) + b"".join(
            _encode(element)[1] for element in value
        )
    if all(isinstance(key, str) for key in value):
        entries = [(_encode(key)[1], *_encode(entry)) for key, entry in value.items()]
        return 13, struct.pack(">bbi", 11, entries[0][1], len(value)) + b"".join(
            key + data for key, _, data in entries
        )
    fields = [
        (field_id, *_encode(field))
        for field_id, field in value.items()
        if field is not None
    ]
    return (
        12,
        b"".join(
            struct.pack(">bh", wire_type, field_id) + data
            for field_id, wire_type, data in fields
        )
        + b"\0",
    )


def encode_item(item):
    """Serialize a stream item as a Thrift binary record, including some fields unknown to readers."""

    def to_token_struct(token):
        return {
            1: 7,
            2: token["token"],
            5: token["lemma"],
            7: dict(PER=0, ORG=1, LOC=2, MISC=9, VEH=12).get(token["entity_type"]),
        }

    def to_content_struct(content):
        by_tagger = (content["sentences"] or {}).items()
        sentences = {
            name: [
                {1: s["tokens"] and [*map(to_token_struct, s["tokens"])]}
                for s in tagged
            ]
            for name, tagged in by_tagger
        }
        return {5: content["clean_visible"], 9: sentences or None}

    fields = {
        1: 0.5,
        2: item["doc_id"],
        4: item["schost"],
        6: item["source"],
        9: item["stream_id"],
        40: [{2: "unknown"}],
    }
    fields[7] = item["body"] and to_content_struct(item["body"])
    fields[10] = item["stream_time"] and {2: item["stream_time"]["zulu_timestamp"]}
    fields[11] = item["other_content"] and {
        name: to_content_struct(content)
        for name, content in item["other_content"].items()
    }
    return _encode(fields)[1]


def _make_chunk_files(rng):
    def make_records(count):
        return b"".join(encode_item(make_item(rng)) for _ in range(count))

    files = {
        "a/plain.sc": make_records(5),
        "a/packed 100%+.sc.xz": lzma.compress(make_records(6)),
        "a/two-streams.sc.xz": lzma.compress(make_records(2))
        + lzma.compress(make_records(2)),
        "b/c/d/cut-record.sc.xz": lzma.compress(make_records(4)[:-9]),
        "b/cut-archive.sc.xz": lzma.compress(make_records(30))[:-400],
        "b/bad-type.sc": make_records(2) + b"\x63" + make_records(2),
        "b/empty.sc": b"",
        "b/error-page.sc.xz": b"<html>503</html>",
        "_late/.hidden.sc.xz": lzma.compress(make_records(3)),
        "unlisted.sc": make_records(3),
    }
    return [{"file_path": path, "file_bytes": data} for path, data in files.items()]


def make_citation(pmid, title, extra_xml=""):
    article = f"<Article><ArticleTitle>{title}</ArticleTitle>{extra_xml}</Article>"
    return (
        f'<MedlineCitation Status="x"><PMID> {pmid} </PMID>{article}</MedlineCitation>'
    )


def _make_corpus_files(rng):
    text = _make_prose(rng, 30).encode()
    tree = {
        "a.txt": text,
        "_hidden/.b.TXT.GZ": gzip.compress(text) + gzip.compress(b" second member"),
        "d/e/f/g/c [1].html.bz2": bz2.compress(EDGE_CASE_PAGES[3].encode()),
        "d/é.tex.xz": lzma.compress(b"\xef\xbb\xbfapple caf\xe9s"),
        "d/x.xml.bgz": gzip.compress(EDGE_CASE_PAGES[4].encode()),
        "d/cut.txt.gz": gzip.compress(text)[:-12],
        "d/wrong.txt.bz2": text,
        "d/wrong.txt.xz": text,
        "empty.htm": b"",
        "image.png": text,
        "v1.txt/txt": text,
    }
    xml = {
        "one.xml": """<set><DOCUMENT id="no"><DocNo> first </DocNo><docno>last</docno><title>A &amp; </title>
            <TITLE>B<i>c</i></TITLE><Text>app<b>le</b>s run<!-- c -->ning<![CDATA[ <fig> ]]>ki&#119;i</Text>
            <note>unread</note></DOCUMENT><w><document id="attr"><document id="in"><text>inner</text></document>
            </document></w><document><docno>news-1</docno><text>blacklisted</text></document>
            <document><document id="child"/></document></set>""",
        "root.xml": f"<document><title>{'long ' * 40}</title><text>{text.decode()}</text><x:y/></document>",
        "broken.xml": "<set><document><text>lost</text></document>",
        "none.xml": "<set/>",
        "empty.xml": "",
    }
    abstract = "<AbstractText>apples H<sub>2</sub>O &lt;fig</AbstractText><C><PMID>9</PMID></C>"
    citations = {
        "set one+.xml": f"<MedlineCitationSet>{make_citation(1, 'apple runs', abstract)}{make_citation('news-1', 'blacklisted')}"
        f"{make_citation(3, 'a & b')}</MedlineCitation>{make_citation(1, 'again')}</MedlineCitationSet>\n",
        "_swallowed.xml": make_citation(4, "cut")[:-30]
        + make_citation(5, "lost too")
        + make_citation(6, "kept to the very end"),
        ".d/unfinished.xml": '<MedlineCitation a="b"><AbstractText>no id</AbstractText></MedlineCitation>'
        + make_citation(8, "unfinished").removesuffix("</MedlineCitation>"),
    }
    return [
        {
            "file_path": f"{corpus}/{path}",
            "corpus": corpus,
            "file_bytes": data if corpus == "tree" else data.encode(),
        }
        for corpus, files in {"tree": tree, "xml": xml, "citations": citations}.items()
        for path, data in files.items()
    ]


def _make_topics():
    texts = [
        None,
        "",
        "the of",
        "unknown",
        "fig",
        "Apple apple BANANA",
        "cherry unknown date",
        "kiwi the grape",
    ]
    texts += [
        "running runs nations",
        "title:fig (and) +grape: [date] or's",
        "amp s",
        "aaaa 12345 2024",
        " ".join(WORDS),
    ]
    controls = [
        {},
        {"site": ".EXAMPLE.com"},
        {"scopes": "NEWS,"},
        {"site": "", "scopes": "", "last_rank": 0},
    ]
    controls += [
        {"first_rank": 2, "last_rank": 6},
        {"site": "org", "scopes": "blog"},
        {"first_rank": 5, "last_rank": 1},
    ]
    rows = [{"qid": f"q{i}", "query_text": text} for i, text in enumerate(texts)]
    return rows + [
        {"qid": f"c{i}", "query_text": "banana fig"} | control
        for i, control in enumerate(controls)
    ]


def _make_query_clauses(rng):
    rows = [
        {
            "qid": f"s{rng.randrange(70)}",
            "kind": rng.choice(["term", "term", "term", "synonym", "phrase", "near"]),
            "terms": rng.choices(
                [*WORDS, "Apple", "12345", "unknown", None],
                k=rng.choice([0, 1, 1, 2, 2, 2, 3]),
            ),
            "occur": rng.choice(["should", "should", "should", "must", "must_not"]),
            "field_name": rng.choice([None] * 12 + ["TITLE", "body", "author", ""]),
            "weight": rng.choice(
                [None] * 4 + [0.0, 0.5, 3.0, -1.0, math.nan, math.inf]
            ),
            "window_size": rng.choice([None, -1, 1, 3, 8, 2**31 - 1]),
        }
        for _ in range(160)
    ]
    repeated_term_lists = [
        ["kiwi", "kiwi"],
        ["apple", "banana", "apple"],
        ["apple", "apples", "banana", "cherry", "date", "fig", "us"],
    ]
    for kind in ("term", "synonym", "phrase", "near"):
        rows += [
            {
                "qid": f"{kind}{len(terms)}",
                "kind": kind,
                "terms": terms,
                "occur": "should",
            }
            for terms in repeated_term_lists
        ]
    return [row | {"clause_id": 500 - 2 * i} for i, row in enumerate(rows)]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    articles = _make_articles(rng)
    chunk_files = _make_chunk_files(rng)
    topics = _make_topics()
    docnos = [row["docno"] for row in articles] + ["unknown"]
    lines = [("chunks", row["file_path"]) for row in chunk_files[:-1]]
    lines += [
        ("chunks", text)
        for text in (
            "",
            " # note",
            "\t a/plain.sc \r",
            "a//plain.sc",
            "a",
            "missing.sc",
        )
    ]
    lines += [
        ("blacklist", text) for text in ("news-1", "", "#blog", " blog", "news-1")
    ]
    forms = [
        ("en", "apple", "appl"),
        ("en", "apples", "appl"),
        ("en", "apples", "appl"),
        ("en", "apples", "pom"),
    ]
    forms += [
        ("en", "banana", "pom"),
        ("en", "fig", None),
        ("en", "fig", ""),
        ("en", "date", ""),
        ("de", "kiwi", "fig"),
    ]
    forms += [("", "grape", "vine")]
    return {
        "articles": articles,
        "stream_items": _make_stream_items(rng),
        "chunk_files": chunk_files,
        "corpus_files": _make_corpus_files(rng),
        "tagged_pages": [
            {
                "page_no": 100 - 3 * i,
                "docno": rng.choice(docnos),
                "url": None,
                "html": html,
            }
            for i, html in enumerate(
                EDGE_CASE_PAGES
                + [
                    f"<title>{_make_prose(rng, 3)}</title>{_make_prose(rng, 12)}"
                    for _ in range(15)
                ]
            )
        ],
        "documents": [
            {"doc_id": row["doc_id"], "text": row["body"]} for row in articles
        ],
        "language_texts": [
            {
                "text_id": row["doc_id"],
                "lang": row["lang"] and f"{row['lang'].upper()}-x",
                "body": row["body"],
            }
            for row in articles
        ],
        "benchmark": [
            {"item_id": i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "topics": topics,
        "query_clauses": _make_query_clauses(rng),
        "judgments": [
            {
                "qid": rng.choice([*topics, {"qid": "unknown"}])["qid"],
                "docno": rng.choice(docnos) or "",
                "relevance": rng.choice([None, -1, 0, 1, 2]),
            }
            for _ in range(150)
        ],
        "doc_priors": [
            {
                "line_no": i,
                "docno": rng.choice(docnos),
                "prior_score": rng.choice([None, math.nan, math.inf, -1, 0.25, 2]),
            }
            for i in range(90)
        ],
        "list_lines": [
            {"line_no": 50 - i, "list_name": name, "line_text": text}
            for i, (name, text) in enumerate(lines)
        ],
        "stop_words": [
            {"list_name": name, "word": word}
            for name, words in {
                "english": ["the", " of\r", "AND", "", None, "who"],
                "other": ["the", "date"],
            }.items()
            for word in words
        ],
        "stem_forms": [dict(zip(("lang", "term", "stem"), form)) for form in forms],
    }


def make_high_hit_count_tables(n_documents=4000):
    """Build short documents from a small vocabulary, so every topic has well over 1000 hits and many tied scores."""
    rng = random.Random(8)
    words = (
        "apple banana cherry fig grape kiwi lime melon olive peach pear plum".split()
    )
    texts = [rng.choices(words, k=rng.randint(2, 6)) for _ in range(n_documents)]
    docnos = [f"{rng.choice(['news', 'blog'])}-{i}" for i in range(n_documents)]
    controls = {
        "apple banana": {"scopes": "news"},
        "fig grape kiwi": {"site": "a.test"},
        "lime pear": {},
    }
    clauses = [
        ("should", "apple"),
        ("should", "fig"),
        ("must_not", "kiwi"),
        ("should", "pear"),
        ("must", "lime"),
    ]

    def make_tagged_content(text):
        tokens = [
            {"token": word, "entity_type": rng.choice(["PER", "PER", None])}
            for word in text
        ]
        return {"clean_visible": "x", "sentences": {"serif": [{"tokens": tokens}]}}

    return {
        "articles": [
            {
                "doc_id": i,
                "docno": docno,
                "url": f"http://{rng.choice('ab')}.test/",
                "body": " ".join(text),
            }
            for i, (docno, text) in enumerate(zip(docnos, texts))
        ],
        "stream_items": [
            {"item_no": i, "doc_id": "d", "body": make_tagged_content(text)}
            for i, text in enumerate(texts)
        ],
        "documents": [
            {"doc_id": i, "text": " ".join(text)} for i, text in enumerate(texts)
        ],
        "benchmark": [
            {"item_id": i, "text": " ".join(words[i:] + words[:2])} for i in range(3)
        ],
        "topics": [
            {"qid": text, "query_text": text} | control
            for text, control in controls.items()
        ],
        "query_clauses": [
            {
                "clause_id": 10 * n_clauses + i,
                "qid": f"s{n_clauses}",
                "kind": "term",
                "terms": [word],
                "occur": occur,
            }
            for n_clauses in (3, 5)
            for i, (occur, word) in enumerate(clauses[:n_clauses])
        ],
        "judgments": [
            {"qid": qid, "docno": d, "relevance": rng.randrange(2)}
            for qid in controls
            for d in docnos[:99]
        ],
        "doc_priors": [
            {"line_no": n, "docno": d, "prior_score": rng.randrange(9) / 4}
            for n, d in enumerate(docnos)
        ],
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the declared schema of the input table `name`. Requires an active SparkSession."""
    schema = SCHEMAS[name]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_files(output_dir: Path, rows: list[dict]) -> str:
    """Write each row's `file_bytes` to its `file_path` under `output_dir`."""
    for row in rows:
        path = output_dir / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_bytes"])
    return str(output_dir)
