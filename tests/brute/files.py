"""Expected results for the raw file ingestion jobs, computed from tables of binary file contents."""

import bz2
import gzip
import io
import lzma
import re
import zlib
from collections import Counter
from contextlib import suppress
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

from tests.brute import text
from tests.brute.collection import join_sorted_distinct, assign_ordinals, weights
from tests.brute.indexing import read_manifest


def _read_exact(stream, size):
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise EOFError
    return data


def _read_int(stream, size):
    return int.from_bytes(_read_exact(stream, size), signed=True)


def _read_value(stream, type_id):
    """Deserialize a Thrift value of the given type. Structs are returned as dicts keyed by field ID."""
    if type_id == 11:
        return _read_exact(stream, _read_int(stream, 4)).decode(errors="replace")
    if type_id == 12:
        return {
            _read_int(stream, 2): _read_value(stream, field_type)
            for field_type in iter(lambda: _read_int(stream, 1), 0)
        }
    if type_id == 13:
        key_type, value_type = _read_exact(stream, 2)
        return {
            _read_value(stream, key_type): _read_value(stream, value_type)
            for _ in range(_read_int(stream, 4))
        }
    if type_id in (14, 15):
        element_type = _read_int(stream, 1)
        return [_read_value(stream, element_type) for _ in range(_read_int(stream, 4))]
    return _read_int(stream, {2: 1, 3: 1, 4: 8, 6: 2, 8: 4, 10: 8}[type_id])


def _decode_content(struct):
    def decode_sentence(fields):
        entity_types = {0: "PER", 1: "ORG", 2: "LOC", 9: "MISC"}
        tokens = fields.get(1, [])
        return {
            "tokens": [
                {
                    "token": t.get(2),
                    "lemma": t.get(5),
                    "entity_type": entity_types.get(t.get(7)),
                }
                for t in tokens
            ]
        }

    if struct is None:
        return None
    return {
        "clean_visible": struct.get(5),
        "sentences": {
            tagger: [*map(decode_sentence, s)]
            for tagger, s in struct.get(9, {}).items()
        },
    }


def decode_records(file):
    """Yield (item, end offset) for each record, stopping at the first corrupt or truncated one."""
    data = file["file_bytes"]
    if file["file_path"].endswith(".xz"):
        compressed, data = data, b""
        with suppress(lzma.LZMAError):
            while compressed:
                decompressor = lzma.LZMADecompressor()
                data, compressed = (
                    data + decompressor.decompress(compressed),
                    decompressor.unused_data,
                )
    stream = io.BytesIO(data)
    with suppress(EOFError, KeyError):
        while True:
            struct = _read_value(stream, 12)
            item = {
                name: struct.get(field_id)
                for name, field_id in dict(
                    stream_id=9, doc_id=2, schost=4, source=6
                ).items()
            }
            item["stream_time"] = {"zulu_timestamp": struct.get(10, {}).get(2)}
            item["body"] = _decode_content(struct.get(7))
            item["other_content"] = {
                name: _decode_content(content)
                for name, content in struct.get(11, {}).items()
            }
            yield item, stream.tell()


def read_chunk_files(c):
    for file in c["chunk_files"]:
        for record_no, (item, end_offset) in enumerate(decode_records(file)):
            body = item["body"]
            tokens = [
                token
                for tagger in (body or {}).get("sentences", ())
                for token in text.tagger_tokens(body, tagger)
            ]
            metadata = [
                item[name] for name in ("stream_id", "doc_id", "schost", "source")
            ]
            text_fields = (
                text.item_time(item),
                text.item_text(body),
                text.item_text(text.item_title(item)),
            )
            yield file[
                "file_path"
            ], record_no, end_offset, *metadata, *text_fields, len(tokens), sum(
                bool(t["entity_type"]) for t in tokens
            )


def _load_listed_items(c):
    files_by_path = {file["file_path"]: file for file in c["chunk_files"]}
    items = [
        item
        for _, _, path, exists, _ in sorted(read_manifest(c))
        if exists
        for item, _ in decode_records(files_by_path[path])
    ]
    usable_items = list(filter(text.is_usable, items))
    return usable_items, c.stem_all(
        dict(enumerate(map(text.item_tokens, usable_items)))
    )


def search_chunk_index(c):
    (items, corpus), stop_words = _load_listed_items(c), c.stop_words()
    for qid, topic in c.topics.items():
        query = weights(
            text.stem(word)
            for word in text.unicode_words(topic["query_text"])
            if word not in stop_words
        )
        for doc, rank, score in corpus.default_run(query):
            metadata = [
                *map(items[doc].get, ("stream_id", "doc_id", "schost", "source")),
                text.item_time(items[doc]),
            ]
            positions = join_sorted_distinct(
                pos for term in corpus.usable(query) for pos in corpus.at(term, doc)
            )
            yield qid, doc, rank, score, *(value or "" for value in metadata), positions


def index_chunk_files(c):
    _, corpus = _load_listed_items(c)
    for term, term_id in assign_ordinals(corpus.places).items():
        title_cf = corpus.label_cf(term, "title")
        yield term, term_id, corpus.df(term), corpus.cf[term], title_cf, corpus.cf[
            term
        ] - title_cf


def stream_chunk_ingest(c):
    decoded_counts = Counter()
    usable_counts = Counter()
    for file in c["chunk_files"]:
        for item, _ in decode_records(file):
            event_time = text.parse_utc_timestamp(text.item_time(item))
            key = item["source"] or "", (
                text.epoch_hour(event_time) if event_time else -1
            )
            decoded_counts[key] += 1
            usable_counts[key] += text.is_usable(item)
    return [(*key, count, usable_counts[key]) for key, count in decoded_counts.items()]


def _corpus_files(c, corpus_name):
    return sorted(
        (row["file_path"], row["file_bytes"])
        for row in c["corpus_files"]
        if row["corpus"] == corpus_name
    )


def index_file_tree(c):
    codecs = {"gz": gzip, "bgz": gzip, "bz2": bz2, "xz": lzma}
    readers = dict.fromkeys(["txt", "text", "tex", "bib"], "plain") | dict.fromkeys(
        ["html", "htm", "xhtml", "xml"], "markup"
    )
    for docno, (path, data) in enumerate(_corpus_files(c, "tree"), 1):
        extensions = ["", *path.rsplit("/")[-1].lower().split(".")[1:]]
        with suppress(EOFError, OSError, ValueError, lzma.LZMAError, zlib.error):
            if extensions[-1] in codecs:
                data = codecs[extensions.pop()].decompress(data)
            if reader := readers.get(extensions[-1]):
                content = data.decode(errors="replace")
                terms = (
                    c.terms(content)
                    if reader == "plain"
                    else c.terms(*(span for span, _ in text.page_text_spans(content)))
                )
                yield path, docno, reader, len(terms), len(set(terms))


def _parse_xml(data):
    return expatbuilder.parseString(data, namespaces=False)


def _find_elements(node, tag, outermost=False):
    for child in node.childNodes:
        is_match = child.nodeType == child.ELEMENT_NODE and child.tagName.lower() == tag
        if is_match:
            yield child
        if not (is_match and outermost):
            yield from _find_elements(child, tag, outermost)


def _extract_texts(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return [node.data]
    return [value for child in node.childNodes for value in _extract_texts(child)]


def _extract_texts_within(node, tag):
    return [
        value
        for element in _find_elements(node, tag, outermost=True)
        for value in _extract_texts(element)
    ]


def index_xml_files(c):
    for path, data in _corpus_files(c, "xml"):
        with suppress(ExpatError):
            for record_no, document in enumerate(
                _find_elements(_parse_xml(data), "document", outermost=True)
            ):
                docnos = [
                    "".join(_extract_texts(element)).strip()
                    for element in _find_elements(document, "docno")
                ]
                docno = docnos[-1] if docnos else document.getAttribute("id")
                terms = c.terms(*_extract_texts_within(document, "text"))
                if docno not in c.blacklist:
                    title = "".join(_extract_texts_within(document, "title"))[:120]
                    yield path, record_no, docno, title, len(terms), len(set(terms))


def index_citation_files(c):
    for path, data in _corpus_files(c, "citations"):
        for record_no, record in enumerate(
            re.findall(b"<MedlineCitation .*?</MedlineCitation>", data, re.DOTALL)
        ):
            with suppress(ExpatError):
                root = _parse_xml(record).documentElement
                pmids = [
                    "".join(_extract_texts(child)).strip()
                    for child in root.childNodes
                    if child.nodeName == "PMID"
                ]
                title_tf, abstract_tf = (
                    Counter(c.terms(*_extract_texts_within(root, tag)))
                    for tag in ("articletitle", "abstracttext")
                )
                if (docno := pmids[0] if pmids else "") not in c.blacklist:
                    yield from (
                        (path, record_no, term, docno, tf, title_tf[term])
                        for term, tf in (title_tf + abstract_tf).items()
                    )
