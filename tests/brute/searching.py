"""Brute-force expected rows for the matching, ranking, query expansion and result presentation plans."""

import re
import statistics
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise, product
from math import inf, log2, sqrt

from tests.brute import formulas, text
from tests.brute.collection import Corpus, join_sorted_distinct, rank_top_k, weights


def search_bm25(c):
    return [(qid, *hit) for qid, scores in c.bm25.items() for hit in rank_top_k(scores)]


stream_live_search = search_bm25


def _compare_models(models, c):
    for (qid, query), (name, model) in product(c.queries.items(), models.items()):
        yield from (
            (qid, name, *hit) for hit in rank_top_k(c.plain.scores(query, model))
        )


search_tf_idf_models = partial(_compare_models, formulas.TF_IDF_MODELS)
search_language_models = partial(_compare_models, formulas.LANGUAGE_MODELS)
search_dfr_models = partial(_compare_models, formulas.DFR_MODELS)
search_parameter_free_models = partial(_compare_models, formulas.PARAMETER_FREE_MODELS)
search_independence_models = partial(_compare_models, formulas.INDEPENDENCE_MODELS)
search_composed_dfr = partial(_compare_models, formulas.COMPOSED_DFR_MODELS)
search_length_normalisations = partial(
    _compare_models, formulas.LENGTH_NORMALISATION_MODELS
)
search_custom_tf_idf = partial(_compare_models, formulas.CUSTOM_TF_IDF_MODELS)
search_field_models = partial(_compare_models, formulas.FIELD_MODELS)
search_multinomial_fields = partial(_compare_models, formulas.MULTINOMIAL_MODELS)


def search_single_field(c):
    return [
        (qid, *hit)
        for qid, query in c.queries.items()
        for hit in rank_top_k(c.plain.scores(query, formulas.title_bm25))
    ]


def search_user_model(c):
    for qid, query in c.queries.items():
        user_scores = c.plain.scores(query, formulas.title_reward)
        yield from (
            (qid, *hit, user_scores[hit[0]])
            for hit in rank_top_k(
                {doc: user_scores[doc] + c.bm25[qid][doc] for doc in user_scores}
            )
        )


def batch_search_run(c):
    for qid, query in c.stemmed_queries.items():
        yield from (
            (qid, d, rank, c.articles[d]["docno"] or "", score)
            for d, rank, score in c.stemmed.default_run(query)
        )


def search_with_user_stages(c):
    forms = {
        (row["term"], row["stem"])
        for row in c["stem_forms"]
        if row["lang"] == "en" and row["stem"] is not None
    }
    for qid, query in c.queries.items():
        expansions = [
            (query[a] / 2, b)
            for a, stem in forms
            if a in query
            for b, other_stem in forms
            if other_stem == stem
        ]
        seen, deduplicated = set(), []
        for doc, _, score in rank_top_k(
            c.plain.scores(
                {term: weight for weight, term in sorted(expansions)} | query
            )
        ):
            docno = c.articles[doc]["docno"]
            if docno is None or docno not in seen:
                deduplicated.append((qid, doc, len(deduplicated), score))
            seen.add(docno)
        yield from deduplicated


def search_by_passage(c):
    corpus = Corpus(
        {
            row["doc_id"]: [(t, "body") for t in text.unicode_words(row["text"])]
            for row in c["documents"]
        }
    )
    for row in c["benchmark"]:
        yield from (
            (row["item_id"], *hit)
            for hit in rank_top_k(
                corpus.scores(weights(text.unicode_words(row["text"])))
            )
        )


def search_entities(c):
    corpus = Corpus(c.item_tokens)
    for qid, query in c.queries.items():
        scores = corpus.scores(query)
        labels = {
            d: {
                corpus.documents[d][pos][2]
                for t in corpus.usable(query)
                for pos in corpus.at(t, d)
            }
            - {None}
            for d in scores
        }
        hits = rank_top_k({doc: score for doc, score in scores.items() if labels[doc]})
        yield from ((qid, *hit, ",".join(sorted(labels[hit[0]]))) for hit in hits)


def search_weighted_entities(c):
    def count_by_field(tokens):
        fields = [
            (section == "title", entity is not None) for _, section, entity in tokens
        ]
        return [
            sum(title for title, _ in fields),
            sum(entity for _, entity in fields),
            fields.count((False, False)),
        ]

    corpus = Corpus(c.item_tokens)
    lengths = {doc: count_by_field(tokens) for doc, tokens in corpus.documents.items()}
    mean_lengths = [statistics.fmean(field) for field in zip(*lengths.values())]
    for qid, query in c.queries.items():
        scores = defaultdict(float)
        for term, doc in (
            (term, doc) for term in corpus.usable(query) for doc in corpus.holders(term)
        ):
            match = corpus.match(term, doc, query[term])
            field_tfs = count_by_field(
                [corpus.documents[doc][pos] for pos in corpus.at(term, doc)]
            )
            match.fields = list(
                zip(
                    [3 * field_tfs[0], 2 * field_tfs[1], field_tfs[2]],
                    lengths[doc],
                    mean_lengths,
                )
            )
            scores[doc] += formulas.FIELD_MODELS["bm25f"](match)
        yield from ((qid, *hit) for hit in rank_top_k(scores))


def search_federated(c):
    return [
        (qid, doc, c.articles[doc]["source"] or "", rank, score)
        for qid, doc, rank, score in search_bm25(c)
    ]


def search_recent_segments(c):
    hours = {doc: hour for hour in sorted(c.by_hour)[-6:] for doc in c.by_hour[hour]}
    recent = c.plain.subset(hours)
    return [
        (qid, d, hours[d], *rest)
        for qid, query in c.queries.items()
        for d, *rest in rank_top_k(recent.scores(query))
    ]


def _docs_with_all_terms(corpus, terms):
    return (
        set.intersection(*(set(corpus.holders(term)) for term in terms))
        if terms
        else set()
    )


def _docs_with_any_term(corpus, terms):
    return {doc for term in terms for doc in corpus.holders(term)}


def phrase_starts(term_positions):
    """Return the start position of each phrase match, given one position list per phrase term."""
    position_sets = [set(positions) for positions in term_positions]
    return [
        start
        for start in term_positions[0]
        if all(start + i in positions for i, positions in enumerate(position_sets))
    ]


def near_anchors(term_positions, width, anchor=0):
    """Return the positions of the term at index `anchor` that are part of a proximity match."""

    def can_complete_match(chosen, remaining):
        if not remaining:
            return True
        candidates = (
            pos
            for pos in remaining[0]
            if pos not in chosen and max(pos, *chosen) - min(pos, *chosen) < width
        )
        return any(
            can_complete_match([*chosen, pos], remaining[1:]) for pos in candidates
        )

    return [
        pos
        for pos in term_positions[anchor]
        if can_complete_match(
            [pos], term_positions[:anchor] + term_positions[anchor + 1 :]
        )
    ]


def match_all_terms(c):
    return [
        (qid, d, c.articles[d]["docno"])
        for qid, query in c.queries.items()
        for d in _docs_with_all_terms(c.plain, query)
    ]


def match_any_terms(c):
    corpus = c.plain
    for row, terms in c.clauses("synonym"):
        for doc in _docs_with_any_term(corpus, terms):
            matched_terms = {term for term in terms if corpus.tf(term, doc)}
            positions = [pos for term in matched_terms for pos in corpus.at(term, doc)]
            title_tf = sum(corpus.tf(term, doc, "title") for term in matched_terms)
            yield row["clause_id"], doc, row["qid"], len(matched_terms), len(
                positions
            ), title_tf, join_sorted_distinct(positions)


def match_phrases(c):
    for row, terms in c.clauses("phrase"):
        for doc in _docs_with_all_terms(c.plain, terms):
            if starts := phrase_starts([c.plain.at(term, doc) for term in terms]):
                yield row["clause_id"], doc, row["qid"], len(
                    starts
                ), join_sorted_distinct(starts)


def match_near(c):
    for row, terms in c.clauses("near"):
        for doc in _docs_with_all_terms(c.plain, terms):
            anchor = min(terms, key=lambda term: (c.plain.tf(term, doc), term))
            positions = [c.plain.at(term, doc) for term in terms]
            width = max(row["window_size"] or 0, len(terms))
            if matches := near_anchors(positions, width, terms.index(anchor)):
                yield row["clause_id"], doc, row["qid"], anchor, len(matches)


def _tokenize_sentences(content):
    for tagger in ("serif", "lingpipecounter"):
        if any(token.get("token") for token in text.tagger_tokens(content, tagger)):
            tagged = [
                (sentence or {}).get("tokens") or []
                for sentence in content["sentences"][tagger]
            ]
            return [
                text.unicode_words(*(token["token"] for token in tokens if token))
                for tokens in tagged
            ]
    return [
        text.unicode_words(part)
        for part in re.split(r"(?a)[.!?]\s", text.item_text(content) or "")
    ]


def match_same_sentence(c):
    sentences = {
        item_id: [
            *map(
                set,
                _tokenize_sentences(text.item_title(item))
                + _tokenize_sentences(item["body"]),
            )
        ]
        for item_id, item in c.items.items()
    }
    for qid, topic in c.topics.items():
        if words := set(text.unicode_words(topic["query_text"])):
            counts = {
                item_id: sum(words <= sentence for sentence in item_sentences)
                for item_id, item_sentences in sentences.items()
            }
            yield from (
                (qid, item_id, count) for item_id, count in counts.items() if count
            )


def lookup_stored_index(c):
    corpus = c.stemmed
    first_id_by_docno = {
        docno: ids[0] for docno, ids in c.ids_by(lambda row: row["docno"] or "").items()
    }
    for qid, docno in {
        (row["qid"], row["docno"]) for row in c["judgments"] if row["qid"] in c.topics
    }:
        doc, prefixes = first_id_by_docno.get(docno), tuple(
            term[:3] for term in c.stemmed_queries[qid]
        )
        metadata = (
            (None,) * 3
            if doc is None
            else (doc, c.articles[doc]["url"] or "", corpus.dl(doc))
        )
        matched_terms = (
            []
            if doc is None
            else [term for term in corpus.vector(doc) if term.startswith(prefixes)]
        )
        for t in matched_terms or [""]:
            yield qid, docno, t, *metadata, corpus.df(t), corpus.cf[t], corpus.tf(
                t, doc
            ), join_sorted_distinct(corpus.capped(t, doc))


def rerank_priors_by_id(c):
    scores = [
        row["prior_score"]
        for row in sorted(c["doc_priors"], key=lambda row: row["line_no"])
    ]
    priors = defaultdict(
        float,
        {d: x for d, x in zip(c.articles, scores) if x is not None and abs(x) < inf},
    )
    for qid, query in c.stemmed_queries.items():
        baseline = {
            doc: (rank, score) for doc, rank, score in c.stemmed.default_run(query)
        }
        for doc, rank, score in rank_top_k(
            {doc: score + priors[doc] for doc, (_, score) in baseline.items()}
        ):
            yield qid, doc, rank, baseline[doc][0], priors[doc], score


def match_empty_queries(c):
    empty_qids = [qid for qid, query in c.queries.items() if not c.plain.usable(query)]
    return [
        (qid, doc, rank) for qid in empty_qids for rank, doc in enumerate(c.articles)
    ]


def hit_counts(c):
    for qid, query in c.queries.items():
        usable_terms = c.plain.usable(query)
        match_counts = list(
            Counter(
                doc for term in usable_terms for doc in c.plain.holders(term)
            ).values()
        )
        yield qid, len(query), len(usable_terms), len(match_counts), match_counts.count(
            len(usable_terms)
        ), max(match_counts, default=0)


def proximity_stats(first_positions, second_positions, length, width):
    """Return the ordered match count, matching window count and minimum distance for a term pair."""
    a, b = set(first_positions), set(second_positions)
    ordered = sum(
        i + width <= length and not b.isdisjoint(range(i + 1, i + width)) for i in a
    )
    starts = {
        start
        for i in a
        for start in range(i - width + 1, i + 1)
        if 0 <= start < max(1, length - width + 1)
    }
    windows = sum(not b.isdisjoint(range(start, start + width)) for start in starts)
    return ordered, windows, min(abs(i - j) for i in a for j in b)


def term_pair_proximity(c):
    corpus = c.plain
    for qid, query in c.queries.items():
        for a, b in combinations(corpus.usable(query), 2):
            yield from (
                (
                    qid,
                    a,
                    b,
                    d,
                    *proximity_stats(corpus.at(a, d), corpus.at(b, d), corpus.dl(d), 5),
                )
                for d in _docs_with_all_terms(corpus, [a, b])
            )


def _structured_queries(c):
    queries = defaultdict(list)
    for row in sorted(c["query_clauses"], key=lambda row: row["clause_id"]):
        if terms := c.terms(*row["terms"]):
            queries[row["qid"]].append(row | {"terms": terms})
    return queries


def _scoring_units(corpus, clauses):
    """Map each term or synonym group to its (normalised query weight, usable member terms)."""
    totals, members = defaultdict(float), {}
    for clause in clauses:
        kind, terms, weight = clause["kind"], clause["terms"], clause["weight"]
        if clause["occur"] == "must_not" and kind != "term":
            continue
        weight = weight if weight is not None and 0 <= weight < inf else 1.0
        is_additive = kind == "synonym" or (
            kind == "term"
            and (clause["occur"] == "should" or clause["field_name"] is not None)
        )
        group = sorted(set(terms))
        for unit, unit_terms in (
            [("{" + " ".join(group) + "}", group)]
            if kind == "synonym"
            else [(t, [t]) for t in terms]
        ):
            totals[unit] = totals[unit] * is_additive + weight
            members[unit] = corpus.usable(unit_terms)
    return {
        unit: (total / (max(totals.values()) or 1), members[unit])
        for unit, total in totals.items()
    }


def prepare_clauses(c):
    corpus = c.stemmed
    for qid, clauses in _structured_queries(c).items():
        for unit, (weight, members) in _scoring_units(corpus, clauses).items():
            yield qid, unit, weight, sum(map(corpus.df, members)), sum(
                corpus.cf[t] for t in members
            ), ("used" if members else "dropped")


def _satisfies_clause(corpus, doc, clause):
    terms = clause["terms"]
    field = clause["field_name"]
    if clause["kind"] == "term":
        return all(
            corpus.tf(term, doc, None if field is None else field.lower())
            for term in terms
        )
    positions = [corpus.capped(term, doc) for term in terms]
    if clause["kind"] == "synonym":
        return any(positions)
    width = max(clause["window_size"] or 0, len(terms))
    return bool(
        phrase_starts(positions)
        if clause["kind"] == "phrase"
        else near_anchors(positions, width)
    )


def search_structured(c):
    def passes_clause_filter(clause, doc):
        if clause["occur"] == "must_not":
            return not _satisfies_clause(corpus, doc, clause)
        is_field_term = clause["kind"] == "term" and clause["field_name"] is not None
        is_required = (
            clause["occur"] == "must"
            or clause["kind"] in ("phrase", "near")
            or is_field_term
        )
        return not is_required or _satisfies_clause(corpus, doc, clause)

    corpus = c.stemmed
    for qid, clauses in _structured_queries(c).items():
        scores = defaultdict(float)
        for weight, members in _scoring_units(corpus, clauses).values():
            for doc in _docs_with_any_term(corpus, members):
                scores[doc] += corpus.group_score(members, doc, weight)
        hits = {
            doc: score
            for doc, score in scores.items()
            if all(passes_clause_filter(clause, doc) for clause in clauses)
        }
        yield from ((qid, *hit) for hit in rank_top_k(hits))


def search_synonyms(c):
    corpus = c.plain
    for row, terms in c.clauses("synonym"):
        members = corpus.usable(terms)
        for doc, rank, score in rank_top_k(
            {
                doc: corpus.group_score(members, doc, 1)
                for doc in _docs_with_any_term(corpus, members)
            }
        ):
            yield row["clause_id"], doc, sum(
                corpus.tf(term, doc) for term in members
            ), rank, score


def search_boolean_modes(c):
    for qid, scores in c.bm25.items():
        full_matches = _docs_with_all_terms(c.plain, c.queries[qid]) & scores.keys()
        positive_docs = {doc for doc, score in scores.items() if round(score, 6) > 0}
        excluded_docs = (
            positive_docs - full_matches
            if len(c.queries[qid]) > 1 and full_matches & positive_docs
            else set()
        )
        for mode, docs in (
            ("and", full_matches),
            ("fallback", scores.keys() - excluded_docs),
        ):
            yield from (
                (qid, mode, *hit)
                for hit in rank_top_k({doc: scores[doc] for doc in docs})
            )


def _rerank_by_dependence(sequential, c):
    corpus = c.plain
    for (qid, query), model in product(c.queries.items(), ("mrf", "dfr")):
        scores = {doc: score for doc, _, score in rank_top_k(c.bm25[qid])}
        all_zero = all(round(score, 6) == 0 for score in scores.values())
        eligible_docs = {
            doc for doc, score in scores.items() if all_zero or round(score, 6) > 0
        }
        for a, b in (
            pairwise(corpus.usable(query))
            if sequential
            else combinations(corpus.usable(query), 2)
        ):
            for doc in eligible_docs & _docs_with_all_terms(corpus, [a, b]):
                positions = [corpus.at(a, doc), corpus.at(b, doc)]
                n_matches = len(phrase_starts(positions)) + (
                    0 if sequential else len(phrase_starts(positions[::-1]))
                )
                bonus = formulas.evaluate_or_zero(
                    formulas.proximity_bonus,
                    model,
                    n_matches,
                    corpus.dl(doc),
                    corpus.N,
                    corpus.T,
                )
                scores[doc] += (query[a] + query[b]) / 2 * bonus
        yield from ((qid, model, *hit) for hit in rank_top_k(scores))


rerank_sequential_dependence = partial(_rerank_by_dependence, True)
rerank_full_dependence = partial(_rerank_by_dependence, False)


def normalize_priors(c):
    values = list(c.priors.values()) or [0.0]
    mean = statistics.fmean(values)
    minimum = min(values)
    value_range = max(values) - min(values)
    for doc, prior in c.priors.items():
        scaled = (prior - minimum) / value_range if value_range else 0.0
        yield doc, prior, prior / mean if mean else 0.0, scaled, -scaled


def rerank_static_prior(c):
    for qid, scores in c.bm25.items():
        combined_scores = {
            doc: score + c.priors[doc] * (round(score, 6) != 0)
            for doc, _, score in rank_top_k(scores)
        }
        yield from ((qid, "added", *hit) for hit in rank_top_k(combined_scores))
        yield from (
            (qid, "prior_only", *hit)
            for hit in rank_top_k(
                {doc: 0.00001 + c.priors[doc] for doc in combined_scores}
            )
        )


def tune_length_normalisation(c):
    def average_precision(qid, b):
        relevant = c.relevant(qid)
        run = rank_top_k(c.plain.scores(c.queries[qid], partial(formulas.bm25, b=b)))
        ranks = [rank for doc, rank, _ in run if doc in relevant]
        return sum((i + 1) / (rank + 1) for i, rank in enumerate(ranks)) / len(relevant)

    judged = [qid for qid in c.topics if c.relevant(qid)]
    map_scores = {
        b: sum(average_precision(qid, b / 10) for qid in judged) / (len(judged) or 1)
        for b in range(1, 11)
    }
    best_b = max(map_scores, key=lambda b: round(map_scores[b], 6))
    return [
        (b, len(judged), map_score, b == best_b) for b, map_score in map_scores.items()
    ]


def features(c, qid, docs):
    """Return each document's feature vector: BM25 score, title score, prior and bias term."""
    title_scores = c.plain.scores(c.queries[qid], formulas.title_bm25)
    return {
        doc: [c.bm25[qid].get(doc, 0.0), title_scores.get(doc, 0.0), c.priors[doc], 1.0]
        for doc in docs
    }


def training_examples(c):
    """Yield (features, label) for every labelled query-document pair."""
    for qid, labels in c.labels.items():
        labelled = [
            doc
            for doc, values in labels.items()
            if any(value is not None for value in values)
        ]
        relevant = c.relevant(qid)
        yield from (
            (values, doc in relevant)
            for doc, values in features(c, qid, labelled).items()
        )


def _feedback_weights(c, qid):
    """Return the total length of the feedback documents and (fb_tf, fb_df, weights by model) for each term."""
    corpus = c.plain
    docs = [doc for doc, _, _ in rank_top_k(c.bm25[qid], 3)]
    term_freqs, doc_freqs = corpus.feedback_counts(docs)
    length, term_stats = term_freqs.total(), {}
    for term, tf in term_freqs.items():
        is_eligible = len(docs) < 2 or term in c.queries[qid] or doc_freqs[term] > 1
        model_weights = formulas.expansion_weights(
            tf, length, corpus.cf[term], corpus.N, corpus.T
        )
        term_stats[term] = (
            tf,
            doc_freqs[term],
            {name: value * is_eligible for name, value in model_weights.items()},
        )
    return length, term_stats


def feedback_term_weights(c):
    return [
        (qid, t, tf, df, *w.values())
        for qid in c.topics
        for t, (tf, df, w) in _feedback_weights(c, qid)[1].items()
    ]


def expand_queries(c):
    N, T = c.plain.N, c.plain.T
    variants = {
        "kl": (
            "kl",
            lambda max_weight, tf, fb_length: tf * log2(T / fb_length) / fb_length,
        ),
        "bo2": (
            "bo2",
            lambda max_weight, tf, fb_length: formulas.bose_einstein(
                tf, tf * fb_length / T
            ),
        ),
        "fixed_share": ("bo1", lambda max_weight, tf, fb_length: max_weight / 0.4),
        "reweight": (
            "bo1",
            lambda max_weight, tf, fb_length: formulas.bose_einstein(tf, tf / N),
        ),
    }
    for qid, query in c.queries.items():
        length, term_stats = _feedback_weights(c, qid)
        for variant, (model, normaliser) in variants.items():
            term_weights = {
                term: values[model]
                for term, (_, _, values) in term_stats.items()
                if values[model] > 0
            }
            ranked = sorted(
                term_weights, key=lambda term: (-round(term_weights[term], 9), term)
            )
            selected = (
                [term for term in ranked if term in query]
                if variant == "reweight"
                else ranked[: max(10, len(query))]
            )
            scale = (
                normaliser(term_weights[ranked[0]], term_stats[ranked[0]][0], length)
                if ranked
                else 0
            )
            expanded = query | {
                term: query.get(term, 0.0)
                + (term_weights[term] / scale if scale else 0)
                for term in selected
            }
            yield from (
                (qid, variant, term, weight, term not in query)
                for term, weight in expanded.items()
            )


def _top_three_docs(run):
    return {doc for doc, _, _ in run[:3]}


def search_with_feedback(c):
    corpus = c.stemmed
    for qid, query in c.stemmed_queries.items():
        if docs := _top_three_docs(corpus.default_run(query)):
            yield from (
                (qid, *hit) for hit in corpus.default_run(corpus.expanded(query, docs))
            )


def enrich_queries(c):
    for qid, row in c.topics.items():
        query = weights(c.terms(text.strip_operators(row["query_text"])))
        expanded = c.pages.expanded(query, _top_three_docs(c.pages.default_run(query)))
        yield from (
            (qid, term, weight, term not in query) for term, weight in expanded.items()
        )


def search_with_judged_feedback(c):
    for qid, query in c.stemmed_queries.items():
        docs = c.relevant(qid)
        yield from (
            (qid, *hit, hit[0] in docs)
            for hit in c.stemmed.default_run(c.stemmed.expanded(query, docs))
        )


def search_iterated_feedback(c):
    for qid, query in c.stemmed_queries.items():
        run, iterations, converged = c.stemmed.default_run(query), 0, False
        while run and iterations < 5 and not converged:
            docs = _top_three_docs(run)
            run, iterations = (
                c.stemmed.default_run(c.stemmed.expanded(query, docs)),
                iterations + 1,
            )
            converged = _top_three_docs(run) == docs
        yield from ((qid, *hit, iterations, converged) for hit in run)


def _result_page(c, qid, run):
    """Filter hits by site and scope, and return (doc_id, rank, original rank, score) for the requested page."""
    topic = c.topics[qid]

    def passes_filters(article):
        authority = re.split(
            "[/?#]", re.sub(r"\A[A-Za-z]+://", "", article["url"] or "")
        )[0]
        host, _, port = authority.partition(":")
        matches_site = host.lower().endswith(
            (topic["site"] or "").lower()
        ) or port.strip("0123456789")
        scope = (article["docno"] or "").split("-")[0].lower()
        return matches_site and (
            not topic["scopes"] or scope in topic["scopes"].lower().split(",")
        )

    filtered_hits = [hit for hit in run if passes_filters(c.articles[hit[0]])]
    first = topic["first_rank"] or 0
    last = inf if topic["last_rank"] is None else topic["last_rank"]
    return [
        (doc, rank, original_rank, score)
        for rank, (doc, original_rank, score) in enumerate(filtered_hits)
        if first <= rank <= last
    ]


def filter_results(c):
    return [
        (qid, *hit)
        for qid, scores in c.bm25.items()
        for hit in _result_page(c, qid, rank_top_k(scores))
    ]


def _first_page_hits(c):
    for qid, scores in c.bm25.items():
        query = text.words(c.topics[qid]["query_text"])
        yield from (
            ((qid, doc, rank), c.articles[doc], query)
            for doc, rank, _ in rank_top_k(scores, 10)
        )


def result_snippets(c):
    return [
        (*hit, text.snippet(article["body"], query))
        for hit, article, query in _first_page_hits(c)
    ]


def decorate_results(c):
    for hit, article, query in _first_page_hits(c):
        title = article["title"]
        escaped_titles = (
            text.escape_html(title),
            text.escape_html(title).replace("'", "&apos;"),
            text.highlight_terms(title, query),
        )
        yield *hit, text.strip_control_chars(
            article["docno"]
        ), text.strip_control_chars(title), *escaped_titles, text.url_encode(
            article["url"]
        )


def search_result_pages(c):
    for qid, query in c.stemmed_queries.items():
        query_words = text.words(c.topics[qid]["query_text"])
        for doc, rank, _, score in _result_page(c, qid, c.stemmed.default_run(query)):
            row = c.articles[doc]
            highlighted = text.highlight_terms(
                row["title"], query_words
            ), text.highlight_terms(text.snippet(row["body"], query_words), query_words)
            yield qid, doc, rank, score, row["docno"] or "", row[
                "url"
            ] or "", *highlighted


def describe_scores(c):
    for qid, scores in c.bm25.items():
        if not (values := list(scores.values())):
            continue
        nonzero = [value for value in values if round(value, 6)] or [0.0]
        positive = [value for value in values if round(value, 6) > 0]
        means = [None] * 4
        if positive:
            power_means = [
                statistics.fmean(value**p for value in positive) ** (1 / p)
                for p in (2, 3)
            ]
            means = [
                statistics.harmonic_mean(positive),
                statistics.geometric_mean(positive),
                *power_means,
            ]
        central_tendency = (
            statistics.fmean(values),
            statistics.fmean(nonzero),
            statistics.median_low(values),
        )
        dispersion = (
            statistics.pvariance(values),
            statistics.pstdev(values),
            statistics.pstdev(values) / sqrt(len(values)),
        )
        yield qid, len(values), min(values), max(values), sum(
            values
        ), *central_tendency, *dispersion, *means
