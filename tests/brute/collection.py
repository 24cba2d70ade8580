"""In-memory input tables and indexes for the reference implementations."""

from collections import Counter, defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute import formulas, text


def rank_top_k(scores, k=1000):
    """Return (doc_id, rank, score) for the `k` highest-scoring documents."""
    ranked_docs = sorted(scores, key=lambda doc: (-round(scores[doc], 6), doc))
    return [(doc, rank, float(scores[doc])) for rank, doc in enumerate(ranked_docs[:k])]


def weights(terms):
    counts = Counter(terms)
    return {term: count / max(counts.values()) for term, count in counts.items()}


def assign_ordinals(values, key=None):
    return {value: ordinal for ordinal, value in enumerate(sorted(values, key=key))}


def join_sorted_distinct(numbers):
    return ",".join(map(str, sorted(set(numbers))))


class Corpus:
    """A positional inverted index built from a mapping of document IDs to (term, label, ...) token lists."""

    def __init__(self, documents):
        self.documents = documents
        self.N = len(documents)
        self.T = sum(map(len, documents.values()))
        self.places = defaultdict(dict)
        self.cf = Counter()
        self.label_length = defaultdict(Counter)
        for doc, tokens in documents.items():
            for pos, (term, label, *_) in enumerate(tokens):
                self.places[term].setdefault(doc, []).append(pos)
                self.cf[term] += 1
                self.label_length[label][doc] += 1
        self.places = dict(self.places)
        self.label_total = Counter(
            {label: lengths.total() for label, lengths in self.label_length.items()}
        )

    def subset(self, doc_ids):
        return Corpus({doc: self.documents[doc] for doc in doc_ids})

    def dl(self, doc):
        return len(self.documents[doc])

    def vector(self, doc):
        return Counter(token[0] for token in self.documents[doc])

    def holders(self, term):
        return self.places.get(term, {})

    def df(self, term):
        return len(self.holders(term))

    def at(self, term, doc):
        return self.holders(term).get(doc, [])

    def capped(self, term, doc):
        return sorted({min(pos, 100_000) for pos in self.at(term, doc)})

    def tf(self, term, doc, label=None):
        positions = self.at(term, doc)
        return (
            len(positions)
            if label is None
            else sum(label in self.documents[doc][pos][1:] for pos in positions)
        )

    def label_cf(self, term, label):
        return sum(self.tf(term, doc, label) for doc in self.holders(term))

    def postings(self):
        return [
            (term, doc)
            for term, posting_list in self.places.items()
            for doc in posting_list
        ]

    def usable(self, terms):
        return [term for term in dict.fromkeys(terms) if 0 < self.cf[term] <= self.N]

    def match(self, term, doc, q):
        fields = [
            (
                self.tf(term, doc, label),
                self.label_length[label][doc],
                self.label_total[label] / self.N,
            )
            for label in ("title", "body")
        ]
        return formulas.Match(
            q,
            self.tf(term, doc),
            self.dl(doc),
            self.df(term),
            self.cf[term],
            self.N,
            self.T,
            fields,
        )

    def scores(self, query, model=formulas.bm25):
        doc_scores = defaultdict(float)
        for term in self.usable(query):
            for doc in self.holders(term):
                doc_scores[doc] += formulas.evaluate_or_zero(
                    model, self.match(term, doc, query[term])
                )
        return dict(doc_scores)

    def group_score(self, terms, doc, q):
        tf = sum(self.tf(term, doc) for term in terms)
        doc_freq = sum(map(self.df, terms))
        return formulas.evaluate_or_zero(
            formulas.bm25,
            formulas.Match(q, tf, self.dl(doc), doc_freq, 1, self.N, self.T),
        )

    def default_run(self, query):
        max_weight = max(query.values(), default=1)
        scores = self.scores(
            {term: q / max_weight for term, q in query.items()}, formulas.pl2
        )
        return [hit for hit in rank_top_k(scores) if round(hit[2], 6) > 0]

    def feedback_counts(self, docs):
        """Return each term's total frequency and document frequency within the feedback documents."""
        term_freqs, doc_freqs = Counter(), Counter()
        for doc in docs:
            term_freqs.update(self.vector(doc))
            doc_freqs.update(self.vector(doc).keys())
        return term_freqs, doc_freqs

    def expanded(self, query, docs):
        tf, doc_freqs = self.feedback_counts(docs)
        w = {
            t: formulas.bose_einstein(tf[t], self.cf[t] / self.N)
            for t in tf
            if t in query or doc_freqs[t] > 1 or len(docs) < 2
        }
        top_terms = sorted(w, key=lambda term: (-round(w[term], 6), term))[
            : max(10, len(query))
        ]
        return query | {
            t: query.get(t, 0)
            + w[t] / formulas.bose_einstein(tf[top_terms[0]], tf[top_terms[0]] / self.N)
            for t in top_terms
        }


class Collection:
    """Lazily loaded input tables from a data directory."""

    def __init__(self, data_dir):
        self._data_dir, self._tables = data_dir, {}

    def __getitem__(self, name):
        if name not in self._tables:
            self._tables[name] = pq.read_table(
                f"{self._data_dir}/{name}.parquet"
            ).to_pylist(maps_as_pydicts="strict")
        return self._tables[name]

    def stop_words(self, *list_names):
        return {
            row["word"].strip()
            for row in self["stop_words"]
            if row["word"] and (not list_names or row["list_name"] in list_names)
        }

    def stem_all(self, documents):
        stop_words = self.stop_words()
        return Corpus(
            {
                doc: [
                    (text.stem(t), *rest) for t, *rest in tokens if t not in stop_words
                ]
                for doc, tokens in documents.items()
            }
        )

    def terms(self, *texts):
        stop_words = self.stop_words()
        return [
            text.stem(word) for word in text.words(*texts) if word not in stop_words
        ]

    def lines(self, name):
        return sorted(
            (row["line_no"], row["line_text"])
            for row in self["list_lines"]
            if row["list_name"] == name
        )

    def clauses(self, kind):
        analysed = [
            (row, text.words(*row["terms"]))
            for row in self["query_clauses"]
            if row["kind"] == kind
        ]
        return [(row, terms) for row, terms in analysed if terms]

    @cached_property
    def blacklist(self):
        return {
            line
            for _, line in self.lines("blacklist")
            if line and not line.startswith("#")
        }

    @cached_property
    def articles(self):
        return {
            row["doc_id"]: row
            for row in sorted(self["articles"], key=lambda row: row["doc_id"])
        }

    def ids_by(self, key):
        groups = defaultdict(list)
        for doc, row in self.articles.items():
            groups[key(row)].append(doc)
        return dict(groups)

    @cached_property
    def by_docno(self):
        return self.ids_by(lambda row: row["docno"])

    @cached_property
    def by_hour(self):
        return self.ids_by(lambda row: text.epoch_hour(row["arrived_at"]))

    @cached_property
    def plain(self):
        fields = ("title", "body")
        return Corpus(
            {
                doc: [(t, f) for f in fields for t in text.words(row[f])]
                for doc, row in self.articles.items()
            }
        )

    @cached_property
    def stemmed(self):
        return self.stem_all(self.plain.documents)

    @cached_property
    def pages(self):
        labels = {"TITLE": "title", "ELSE": "body"}
        return self.stem_all(
            {
                p["page_no"]: [(t, labels[f]) for t, f in text.page_tokens(p["html"])]
                for p in self["tagged_pages"]
            }
        )

    @cached_property
    def items(self):
        return {
            item["item_no"]: item
            for item in self["stream_items"]
            if text.is_usable(item)
        }

    @cached_property
    def item_tokens(self):
        return {item_no: text.item_tokens(item) for item_no, item in self.items.items()}

    @cached_property
    def topics(self):
        return {row["qid"]: row for row in self["topics"]}

    @cached_property
    def queries(self):
        return {
            qid: weights(text.words(row["query_text"]))
            for qid, row in self.topics.items()
        }

    @cached_property
    def stemmed_queries(self):
        return {
            qid: weights(self.terms(row["query_text"]))
            for qid, row in self.topics.items()
        }

    @cached_property
    def bm25(self):
        return {qid: self.plain.scores(query) for qid, query in self.queries.items()}

    @cached_property
    def priors(self):
        rows = sorted(self["doc_priors"], key=lambda row: row["line_no"])
        finite_rows = [
            row
            for row in rows
            if row["prior_score"] is not None and abs(row["prior_score"]) < float("inf")
        ]
        latest_priors = {
            row["docno"]: row["prior_score"]
            for row in finite_rows
            if row["docno"] is not None
        }
        return {
            doc: latest_priors.get(row["docno"], 0.0)
            for doc, row in self.articles.items()
        }

    @cached_property
    def labels(self):
        """All relevance labels, including nulls, keyed by topic and judged article."""
        labels = {qid: defaultdict(list) for qid in self.topics}
        for row in self["judgments"]:
            for doc in (
                self.by_docno.get(row["docno"], []) if row["qid"] in labels else []
            ):
                labels[row["qid"]][doc].append(row["relevance"])
        return labels

    def relevant(self, qid):
        return {
            doc
            for doc, values in self.labels[qid].items()
            if any((value or 0) > 0 for value in values)
        }
