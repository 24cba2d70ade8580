"""Expected results for the document analysis, index building and index maintenance jobs."""

import re
from collections import Counter, defaultdict
from itertools import accumulate

from tests.brute import text
from tests.brute.collection import Corpus, join_sorted_distinct, assign_ordinals


def index_articles(c):
    corpus = c.stemmed
    return [
        (
            t,
            d,
            corpus.tf(t, d),
            corpus.tf(t, d, "title"),
            corpus.dl(d),
            join_sorted_distinct(corpus.capped(t, d)),
        )
        for t, d in corpus.postings()
    ]


invert_direct_index = index_articles


def index_stream_items(c):
    corpus = c.stem_all(c.item_tokens)
    for term, doc in corpus.postings():
        label_counts = Counter(
            corpus.documents[doc][pos][2] for pos in corpus.at(term, doc)
        )
        entities = ",".join(
            sorted(f"{label}:{count}" for label, count in label_counts.items() if label)
        )
        section_tfs = [
            corpus.tf(term, doc, section) for section in ("title", "body", "lemma")
        ]
        yield term, doc, corpus.tf(term, doc), corpus.dl(
            doc
        ), *section_tfs, entities, join_sorted_distinct(corpus.capped(term, doc))


def index_tagged_pages(c):
    corpus = c.pages
    return [
        (
            t,
            d,
            corpus.tf(t, d),
            corpus.tf(t, d, "title"),
            corpus.dl(d),
            corpus.label_length["title"][d],
        )
        for t, d in corpus.postings()
    ]


def index_without_duplicates(c):
    groups = sorted(
        (ids, docno) for docno, ids in c.ids_by(lambda row: row["docno"] or "").items()
    )
    for new_id, (ids, docno) in enumerate(groups):
        yield ids[0], new_id, docno, len(ids) - 1, c.stemmed.dl(ids[0]), len(
            c.stemmed.vector(ids[0])
        )


def index_document_shards(c):
    ids = list(c.articles)
    shard_size = -(-len(c.articles) // 26)
    for shard_id in range(26):
        shard = c.stemmed.subset(
            ids[shard_id * shard_size : (shard_id + 1) * shard_size]
        )
        yield from (
            (shard_id, t, shard.df(t), shard.cf[t], shard.N, shard.T)
            for t in shard.places
        )


def finish_partitioned_index(c):
    corpus = c.stemmed
    return [
        (t, max(0, ord(t[0]) - ord("a")), term_id, corpus.df(t), corpus.cf[t])
        for t, term_id in assign_ordinals(corpus.places).items()
    ]


def index_leading_terms(c):
    stop_words = c.stop_words()
    allowed_ids = [
        doc for doc, row in c.articles.items() if row["docno"] not in c.blacklist
    ]
    leading_tokens = {
        doc: [token for token in c.plain.documents[doc] if token[0] not in stop_words][
            :100
        ]
        for doc in allowed_ids
    }
    corpus = Corpus({doc: tokens for doc, tokens in leading_tokens.items() if tokens})
    return [
        (t, d, corpus.tf(t, d), corpus.dl(d), corpus.N) for t, d in corpus.postings()
    ]


def block_postings(c):
    corpus = c.plain
    return [
        (
            t,
            d,
            corpus.tf(t, d),
            join_sorted_distinct(min(pos // 10, 100_000) for pos in corpus.at(t, d)),
        )
        for t, d in corpus.postings()
    ]


def delimited_postings(c):
    for item_no, item in {item["item_no"]: item for item in c["stream_items"]}.items():
        terms = [
            token["token"].lower()
            for token in text.tagger_tokens(item["body"], "serif")
            if token["token"]
        ]
        delimiter_mask = [term in (".", "!", "?") for term in terms]
        blocks_by_term = defaultdict(list)
        for term, is_delimiter, block in zip(
            terms, delimiter_mask, accumulate(map(int, delimiter_mask))
        ):
            if not is_delimiter:
                blocks_by_term[term].append(block)
        yield from (
            (
                term,
                item_no,
                len(blocks),
                delimiter_mask.count(False),
                join_sorted_distinct(blocks),
            )
            for term, blocks in blocks_by_term.items()
        )


def document_stats(c):
    corpus, lengths = c.plain, c.plain.label_length
    return [
        (
            d,
            i,
            corpus.dl(d),
            len(corpus.vector(d)),
            lengths["title"][d],
            lengths["body"][d],
        )
        for i, d in enumerate(c.articles)
    ]


def collection_stats(c):
    corpus = c.plain
    token_counts = [corpus.T, corpus.label_total["title"], corpus.label_total["body"]]
    n_empty = sum(not corpus.dl(doc) for doc in c.articles)
    return [
        (
            corpus.N,
            n_empty,
            *token_counts,
            len(corpus.places),
            len(corpus.postings()),
            *(count / (corpus.N or 1) for count in token_counts),
        )
    ]


def build_direct_index(c):
    corpus = c.stemmed
    for doc in c.articles:
        entries = [
            f"{t}:{corpus.tf(t, doc)}:{corpus.tf(t, doc, 'title')}"
            for t in sorted(corpus.vector(doc))
        ]
        yield doc, len(entries), corpus.dl(doc), " ".join(entries)


def build_reverse_meta(c):
    for key in ("docno", "url"):
        yield from (
            (key, value, ids[0], len(ids))
            for value, ids in c.ids_by(lambda row: row[key] or "").items()
        )


def merge_indexes(c):
    pages = sorted(c["tagged_pages"], key=lambda page: page["page_no"])
    docnos = [row["docno"] or "" for row in [*c.articles.values(), *pages]]
    corpus = Corpus(
        dict(
            enumerate(
                [
                    *c.stemmed.documents.values(),
                    *(c.pages.documents[p["page_no"]] for p in pages),
                ]
            )
        )
    )
    return [
        (t, d, docnos[d], corpus.tf(t, d), corpus.tf(t, d, "title"), corpus.df(t))
        for t, d in corpus.postings()
    ]


def append_with_new_ids(c):
    new_rows = sorted(c["documents"], key=lambda row: row["doc_id"])
    docnos = [row["docno"] or "" for row in c.articles.values()] + [
        str(row["doc_id"]) for row in new_rows
    ]
    bodies = [[(term, "body") for term in c.terms(row["text"])] for row in new_rows]
    corpus = Corpus(dict(enumerate([*c.stemmed.documents.values(), *bodies])))
    return [
        (t, d, docnos[d], d >= len(c.articles), corpus.tf(t, d), corpus.df(t), corpus.N)
        for t, d in corpus.postings()
    ]


def merge_lexicons(c):
    for term, term_id in assign_ordinals({*c.stemmed.places, *c.pages.places}).items():
        entries = [
            (
                corpus.df(term),
                corpus.cf[term],
                corpus.label_cf(term, "title"),
                int(term in corpus.places),
            )
            for corpus in (c.stemmed, c.pages)
        ]
        yield term, term_id, *map(sum, zip(*entries))


def relayout_index(c):
    """Return per-term statistics, omitting `range_no` because the range boundaries are unspecified."""
    corpus = c.stemmed
    return [
        (
            t,
            corpus.df(t),
            corpus.cf[t],
            sum(len(corpus.capped(t, d)) for d in corpus.holders(t)),
        )
        for t in corpus.places
    ]


def export_index(c):
    corpus = c.stemmed
    yield from (
        ("postings", f"{t} {d} {corpus.tf(t, d)}") for t, d in corpus.postings()
    )
    yield from (
        ("lexicon", f"{t} {corpus.df(t)} {corpus.cf[t]}") for t in corpus.places
    )
    for doc, row in c.articles.items():
        yield "documents", f"{doc} {corpus.dl(doc)}"
        yield "meta", f"{doc} " + re.sub("[\r\n]", " ", row["docno"] or "")


def append_documents(c):
    ids_by_day = c.ids_by(lambda row: text.epoch_hour(row["arrived_at"]) // 24)
    corpus = c.stemmed
    latest_batch = c.stemmed.subset(ids_by_day[max(ids_by_day)] if ids_by_day else [])
    return [
        (t, corpus.df(t), corpus.cf[t], latest_batch.df(t), latest_batch.cf[t])
        for t in corpus.places
    ]


append_counted_documents = append_documents


def retain_recent_segments(c):
    hour_by_doc = {
        doc: hour for hour in sorted(c.by_hour)[-24:] for doc in c.by_hour[hour]
    }
    corpus = c.stemmed.subset(hour_by_doc)
    return [
        (
            t,
            corpus.df(t),
            corpus.cf[t],
            len({hour_by_doc[d] for d in corpus.holders(t)}),
            corpus.N,
        )
        for t in corpus.places
    ]


def _segment_lexicons(c, segments):
    for segment_id, ids in segments.items():
        segment = c.stemmed.subset(ids)
        yield from (
            (segment_id, t, segment.df(t), segment.cf[t], segment.N)
            for t in segment.places
        )


def consolidate_segments(c):
    merged_segments = defaultdict(list)
    for hour, ids in c.by_hour.items():
        merged_segments[hour if hour == max(c.by_hour) else min(c.by_hour)] += ids
    return _segment_lexicons(c, merged_segments)


def index_article_stream(c):
    return _segment_lexicons(c, c.by_hour)


def stream_sliding_index(c):
    corpus = c.plain.subset(
        doc for hour in sorted(c.by_hour)[-24:] for doc in c.by_hour[hour]
    )
    return [(t, corpus.df(t), corpus.cf[t]) for t in corpus.places]


def stream_running_lexicon(c):
    corpus = c.plain
    return [(t, corpus.df(t), corpus.cf[t], corpus.N, corpus.T) for t in corpus.places]


def stream_unique_items(c):
    first_item_by_docno = {
        c.items[item_no]["doc_id"]: c.items[item_no]
        for item_no in sorted(c.items, reverse=True)
    }
    return [
        (docno, item["item_no"], item["stream_id"], len(item["body"]["clean_visible"]))
        for docno, item in first_item_by_docno.items()
    ]


def read_manifest(c):
    file_sizes = {row["file_path"]: len(row["file_bytes"]) for row in c["chunk_files"]}
    lines = [
        (line_no, line.strip(text.TRIM_CHARS)) for line_no, line in c.lines("chunks")
    ]
    entries = [(line_no, path) for line_no, path in lines if path and path[0] != "#"]
    return [
        (line_no, i, path, path in file_sizes, file_sizes.get(path))
        for i, (line_no, path) in enumerate(entries)
    ]


def _item_meta(item):
    return [
        item["stream_id"],
        item["doc_id"],
        item["schost"],
        item["source"],
        text.item_time(item),
    ]


def stream_item_docs(c):
    for item_no, item in c.items.items():
        title = text.item_text(text.item_title(item))
        body = item["body"]["clean_visible"]
        yield item_no, *_item_meta(item), text.parse_utc_timestamp(
            text.item_time(item)
        ), title, len(body)


def annotated_tokens(c):
    return [
        (item_no, pos, *token)
        for item_no, tokens in c.item_tokens.items()
        for pos, token in enumerate(tokens)
    ]


def build_meta(c):
    for item_no, meta_id in assign_ordinals(c.items).items():
        values = [value or "" for value in _item_meta(c.items[item_no])]
        truncated = [
            value[:max_length]
            for value, max_length in zip(values, (320, 200, 500, 140, 50))
        ]
        yield item_no, meta_id, *truncated, sum(
            a != b for a, b in zip(values, truncated)
        )


def tagged_page_tokens(c):
    return [
        (p["page_no"], i, *token)
        for p in c["tagged_pages"]
        for i, token in enumerate(text.page_tokens(p["html"]))
    ]


def extract_selected_tags(c):
    return [
        (page["page_no"], *key, tf)
        for page in c["tagged_pages"]
        for key, tf in Counter(text.selected_terms(page["html"])).items()
    ]


def page_abstracts(c):
    def extract_abstract(html, field, max_length):
        field_text = " ".join(
            span for span, name in text.page_text_spans(html) if name == field
        )
        return (
            re.sub(f"[{text.ASCII_SPACE}]+", " ", field_text)
            .strip(" ")[:max_length]
            .strip(" ")
        )

    for page in c["tagged_pages"]:
        yield page["page_no"], page["docno"], extract_abstract(
            page["html"], "TITLE", 120
        ), extract_abstract(page["html"], "ELSE", 500)


def sort_by_docno(c):
    def natural_sort_key(doc):
        docno = c.articles[doc]["docno"]
        parts = re.findall("[A-Za-z0-9_]+", docno or "")
        return (
            docno is None,
            [(0, int(part)) if part.isdigit() else (1, part) for part in parts],
            doc,
        )

    return [
        (doc, c.articles[doc]["docno"], ordinal)
        for doc, ordinal in assign_ordinals(c.articles, natural_sort_key).items()
    ]


def aggregate_term_stats(occurrences):
    """Aggregate (key, doc, form) occurrences into (*key, df, cf, n_forms) rows."""
    groups = defaultdict(list)
    for key, doc, form in occurrences:
        groups[key].append((doc, form))
    return [
        (*key, len({d for d, _ in group}), len(group), len({f for _, f in group}))
        for key, group in groups.items()
    ]


def multilingual_tokens(c):
    for row in c["language_texts"]:
        lang = re.split("[-_]", (row["lang"] or "").strip().lower())[0]
        yield from (
            (lang, row["text_id"], token) for token in text.unicode_words(row["body"])
        )


def unicode_tokens(c):
    return [
        (row["lang"], d, t)
        for d, row in c.articles.items()
        for t in text.unicode_words(row["title"], row["body"])
    ]


def tokenize_unicode(c):
    return [
        row[:-1]
        for row in aggregate_term_stats(
            ((lang or "", t), d, t) for lang, d, t in unicode_tokens(c)
        )
    ]


def tokenize_social(c):
    for doc, row in c.articles.items():
        yield from (
            (doc, *token)
            for token in enumerate(
                text.unicode_words(row["title"], row["body"], also="@/")
            )
        )


def tokenize_identity(c):
    for column in ("feed", "source", "url"):
        yield from (
            (column, value, len(ids), ids[0])
            for value, ids in c.ids_by(lambda row: row[column]).items()
            if value
        )


def stem_vocabulary(c):
    cfs_by_stem = defaultdict(list)
    for term, cf in c.plain.cf.items():
        cfs_by_stem[text.stem(term)].append(cf)
    for term, cf in c.plain.cf.items():
        form_cfs = cfs_by_stem[text.stem(term)]
        yield term, cf, text.stem(term), text.stem(term, weak=True), len(form_cfs), sum(
            form_cfs
        )


def stem_vocabulary_legacy(c):
    return [
        (t, cf, text.stem(t, legacy=True), text.stem(t, weak=True, legacy=True))
        for t, cf in c.plain.cf.items()
    ]


def stem_by_language(c):
    entries = sorted(
        ((row["lang"], row["term"]), row["stem"])
        for row in c["stem_forms"]
        if row["stem"]
    )
    min_stems = dict(reversed(entries))
    return aggregate_term_stats(
        ((lang or "", min_stems.get((lang, t), t)), d, t)
        for lang, d, t in unicode_tokens(c)
    )


def analyze_custom_chain(c):
    stop_words = c.stop_words("english", "web")
    texts = [
        (doc, row[field] or "")
        for doc, row in c.articles.items()
        for field in ("title", "body")
    ]
    tokens = [
        (doc, token.lower())
        for doc, value in texts
        for token in re.findall("[A-Za-z0-9-]+", value)
    ]
    filtered_tokens = [
        (d, t)
        for d, t in tokens
        if t in ("who", "us", "2021") or (t not in stop_words and re.search("[a-z]", t))
    ]
    return aggregate_term_stats(
        ((token[:12],), doc, token) for doc, token in filtered_tokens
    )


def estimate_vocabulary_size(c):
    """Return per-source and overall statistics, using exact rather than approximate distinct term counts."""
    groups = [
        (False, source, c.plain.subset(ids))
        for source, ids in c.ids_by(lambda row: row["source"] or "").items()
    ]
    return [
        (is_total, source, corpus.N, corpus.T, len(corpus.places))
        for is_total, source, corpus in [*groups, (True, "", c.plain)]
    ]


def assign_term_ids(c):
    corpus = c.plain
    first_seen_ids = {term: term_id for term_id, term in enumerate(corpus.places)}
    id_maps = [
        assign_ordinals(corpus.places),
        first_seen_ids,
        assign_ordinals(corpus.places, lambda term: (-corpus.cf[term], term)),
    ]
    return [
        (
            t,
            corpus.df(t),
            corpus.cf[t],
            corpus.label_cf(t, "title"),
            *(id_map[t] for id_map in id_maps),
        )
        for t in corpus.places
    ]


def lookup_terms(c):
    term_ids = assign_ordinals(c.plain.places)
    return [
        (qid, t, term_ids.get(t), c.plain.df(t), c.plain.cf[t])
        for qid, query in c.queries.items()
        for t in query
    ]


def term_range(c):
    for prefix in {
        term[:3] for query in c.queries.values() for term in query if len(term) >= 3
    }:
        term_ordinals = assign_ordinals(
            term for term in c.plain.places if prefix <= term < prefix + "{"
        )
        yield from (
            (prefix, t, c.plain.df(t), c.plain.cf[t], ordinal)
            for t, ordinal in term_ordinals.items()
        )


def lookup_postings(c):
    corpus = c.plain
    matches = [
        (qid, d, t)
        for qid, query in c.queries.items()
        for d in c.labels[qid]
        for t in query
        if corpus.tf(t, d)
    ]
    return [
        (
            qid,
            d,
            t,
            corpus.tf(t, d),
            corpus.tf(t, d, "title"),
            corpus.dl(d),
            join_sorted_distinct(corpus.at(t, d)),
        )
        for qid, d, t in matches
    ]


def lookup_meta(c):
    for docno in {row["docno"] for row in c["judgments"]}:
        if ids := c.by_docno.get(docno):
            first_row = c.articles[ids[0]]
            yield docno, len(ids), ids[0], first_row["url"] or "", first_row[
                "source"
            ] or "", first_row["published_at"]
        else:
            yield docno, 0, None, None, None, None
