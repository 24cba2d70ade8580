"""Brute-force reference implementations of the LLM data operators."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def pack_uint32(ids):
    return b"".join(struct.pack("<I", value) for value in ids)


def simhash(text, size=4):
    tokens = words(ascii_lower(text))
    shingles = sliding_windows(tokens, size) or ([tokens] if tokens else [])
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_id_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def close_pairs(fingerprints, max_distance):
    """Return the key pairs whose 64-bit fingerprints have a Hamming distance of at most `max_distance`."""
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def component_ids(texts, max_distance=4):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    return min_id_components(texts, close_pairs(fingerprints, max_distance))


def deduplicated_words(texts, size=13):
    """Map each doc_id to the words left after removing n-grams seen in earlier documents."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        starts = [
            pos
            for pos, ngram in enumerate(sliding_windows(doc_words, size))
            if ngram in seen
        ]
        duplicate_positions = {pos + offset for pos in starts for offset in range(size)}
        deduplicated[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in duplicate_positions
        ]
        seen.update(sliding_windows(doc_words, size))
    return deduplicated


def rule_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    doc_words = words(text)
    lines = (text or "").split("\n")
    counts = Counter(sliding_windows(doc_words, 3))
    repeated = {
        pos + offset
        for pos, ngram in enumerate(sliding_windows(doc_words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(
        bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    failed = len(doc_words) < 50 or 2 * len(repeated) > len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def template_starts(text, template):
    """Return the template start offsets, in words, at which all its key phrases align with the text."""
    doc_words = license_words(text)
    template_words = license_words(template.text)
    starts = []
    for phrase in map(
        tuple, map(license_words, template.key_phrases or [template.text])
    ):
        offset = sliding_windows(template_words, len(phrase)).index(phrase)
        starts.append(
            {
                pos - offset
                for pos, window in enumerate(sliding_windows(doc_words, len(phrase)))
                if window == phrase
            }
        )
    return sorted(set.intersection(*starts))


def count_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def check_packing(pieces, ids_by_doc, capacity=2048):
    """Assert that each token is packed exactly once and sequences have no gaps. Return the padding ratio."""
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert piece.length > 0 and piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            pack_uint32(ids[piece.start : piece.start + piece.length])
        )
        by_doc[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def contiguous_length(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == list(accumulate(lengths, initial=0))[:-1]
        return sum(lengths)

    assert {doc: contiguous_length(spans) for doc, spans in by_doc.items()} == {
        doc: len(token_ids) for doc, token_ids in ids_by_doc.items()
    }
    lengths = list(map(contiguous_length, by_sequence.values()))
    assert max(lengths) <= capacity
    return 1 - sum(lengths) / (capacity * len(lengths))
