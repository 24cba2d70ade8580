"""Naive reference implementations of tokenization, stemming, HTML parsing and display formatting."""

import re
import unicodedata
from datetime import UTC, datetime
from functools import cache
from itertools import groupby

ASCII_SPACE = " \t\n\x0b\f\r"
TRIM_CHARS = "".join(chr(code) for code in range(33))


@cache
def _is_valid_token(token):
    longest_run = max(len(list(run)) for _, run in groupby(token))
    return (
        len(token) <= 2000
        and sum(c.isdecimal() for c in token) <= 4
        and longest_run < 4
    )


def words(*texts):
    return [
        t.lower()
        for text in texts
        for t in re.findall("[A-Za-z0-9]+", text or "")
        if _is_valid_token(t)
    ]


def unicode_words(*texts, also=""):
    @cache
    def is_token_char(c):
        return c.isalpha() or c in also or unicodedata.category(c) in ("Nd", "Mn", "Mc")

    runs = [
        "".join(run)
        for text in texts
        for is_token, run in groupby(text or "", is_token_char)
        if is_token
    ]
    return [token.lower() for token in runs if _is_valid_token(token)]


def _consonant_flags(word):
    flags = []
    for c in word:
        flags.append(c not in "aeiou" and (c != "y" or not flags or not flags[-1]))
    return flags


def _porter_measure(word):
    flags = _consonant_flags(word)
    return sum(not a and b for a, b in zip(flags, flags[1:]))


def _ends_with_cvc(word):
    return _consonant_flags(word)[-3:] == [True, False, True] and word[-1] not in "wxy"


def _replace_suffix(word, rules, measure_threshold):
    """Replace the longest matching suffix if the stem's Porter measure exceeds `measure_threshold`.

    `rules` maps each replacement to the space-separated suffixes it replaces.
    """
    matches = [
        (len(s), replacement)
        for replacement, suffixes in rules.items()
        for s in suffixes.split()
        if word.endswith(s)
    ]
    length, replacement = max(matches, default=(0, ""))
    return (
        word[:-length] + replacement
        if length and _porter_measure(word[:-length]) > measure_threshold
        else word
    )


@cache
def stem(word, weak=False, legacy=False):
    if len(word) < 3:
        return word
    if not (legacy and len(word) == 3):
        word = _replace_suffix(word, {"ss": "sses ss", "i": "ies", "": "s"}, -1)
    base = re.sub(r"(ed|ing)\Z", "", word)
    if word.endswith("eed"):
        word = _replace_suffix(word, {"ee": "eed"}, 0)
    elif (
        base != word
        and not all(_consonant_flags(base))
        and (any(_consonant_flags(base)) or not legacy)
    ):
        has_double_consonant = (
            len(base) > 1 and base[-1] == base[-2] and _consonant_flags(base)[-1]
        )
        if base[-2:] in ("at", "bl", "iz"):
            word = base + "e"
        elif has_double_consonant and base[-1] not in "lsz":
            word = base[:-1]
        else:
            word = base + "e" * (_porter_measure(base) == 1 and _ends_with_cvc(base))
    if (
        (legacy or not weak)
        and word[-1] == "y"
        and not all(_consonant_flags(word[:-1]))
    ):
        word = word[:-1] + "i"
    if weak:
        return word
    step2_rules = {
        "al": "alli alism aliti",
        "ance": "anci",
        "ate": "ational ation ator",
        "ble": "bli biliti",
        "e": "eli",
        "ence": "enci",
        "ent": "entli",
        "ful": "fulness",
        "ive": "iveness iviti",
        "ize": "izer ization",
        "log": "logi",
        "ous": "ousli ousness",
        "tion": "tional",
    }
    word = _replace_suffix(word, step2_rules, 0)
    word = _replace_suffix(
        word, {"ic": "icate iciti ical", "al": "alize", "": "ative ful ness"}, 0
    )
    ion = "tion sion" if legacy else "ion" * word.endswith(("tion", "sion"))
    word = _replace_suffix(
        word,
        {
            "": f"al ance ence er ic able ible ant ement ment ent {ion} ou ism ate iti ous ive ize"
        },
        1,
    )
    if word[-1] == "e" and (
        _porter_measure(word[:-1]) > 1
        or (_porter_measure(word[:-1]) == 1 and not _ends_with_cvc(word[:-1]))
    ):
        word = word[:-1]
    return word[:-1] if word[-2:] == "ll" and _porter_measure(word) > 1 else word


def scan_html(html):
    """Parse HTML into a stream of ('text', span), ('open', name) and ('close', name) events."""
    html, pos = html or "", 0
    while pos < len(html):
        first, end = html[pos], pos + 1
        if html.startswith("<![CDATA[", pos):
            pos += 9
            continue
        delimiters = {"<": "<>", "&": "<>; "}.get(first, "<&")
        while end < len(html) and html[end] not in delimiters:
            end += 1
        if first == "<":
            name = re.split(f"[{ASCII_SPACE}]", html[pos + 1 : end])[0].lower()
            yield ("close", name[1:]) if name.startswith("/") else ("open", name)
        elif first != "&":
            yield "text", html[pos:end]
        pos = end + (first in "<&" and html[end : end + 1] != "<")


def page_text_spans(html):
    """Yield (text, 'TITLE' or 'ELSE') for each visible text span."""
    skipped_tag, in_title = None, False
    for event, value in scan_html(html):
        if skipped_tag:
            skipped_tag = (
                None if (event, value) == ("close", skipped_tag) else skipped_tag
            )
        elif event == "text":
            yield value, "TITLE" if in_title else "ELSE"
        elif value == "title":
            in_title = event == "open"
        elif event == "open" and value in ("dochdr", "script", "style"):
            skipped_tag = value


def page_tokens(html):
    return [
        (token, field) for text, field in page_text_spans(html) for token in words(text)
    ]


def selected_terms(html):
    field_by_tag = {
        "title": "HEADING",
        "h1": "HEADING",
        "h2": "HEADING",
        "p": "TEXT",
        "code": "CODE",
    }
    field_by_tag |= dict.fromkeys(["dochdr", "script", "style", "aside"])
    open_tags = []
    for event, value in scan_html(html):
        if event == "open" and value in field_by_tag:
            open_tags.append(value)
        elif event == "close" and value in open_tags:
            while open_tags.pop() != value:
                pass
        elif event == "text" and open_tags and (field := field_by_tag[open_tags[-1]]):
            terms = (
                [value.strip(ASCII_SPACE).lower()] if field == "CODE" else words(value)
            )
            yield from ((field, term) for term in terms if term)


def tagger_tokens(content, tagger):
    sentences = ((content or {}).get("sentences") or {}).get(tagger) or []
    return [
        token
        for sentence in sentences
        if sentence
        for token in sentence.get("tokens") or []
        if token is not None
    ]


def item_text(content):
    return (content or {}).get("clean_visible")


def item_title(item):
    return (item.get("other_content") or {}).get("title")


def item_time(item):
    return (item.get("stream_time") or {}).get("zulu_timestamp")


def is_usable(item):
    return item.get("doc_id") is not None and bool(item_text(item.get("body")))


def item_tokens(item):
    """Return the item's (token, section, entity) tuples in order."""
    tokens = []
    for section, content in (("title", item_title(item)), ("body", item["body"])):
        if not item_text(content):
            continue
        taggers = [
            t
            for t in ("serif", "lingpipecounter")
            if (content.get("sentences") or {}).get(t) is not None
        ]
        if not taggers:
            tokens += [(token, section, None) for token in words(item_text(content))]
        for tagger in taggers:
            for token in tagger_tokens(content, tagger):
                lemma = token.get("lemma") or ""
                entity_type = token.get("entity_type")
                if len(lemma) > 1 or lemma == "i":
                    tokens.append((lemma.lower(), "lemma", None))
                if token.get("token"):
                    entity = (
                        f"{tagger[:8].capitalize()}_{entity_type}"
                        if entity_type in ("PER", "ORG", "LOC", "MISC")
                        else None
                    )
                    tokens.append(
                        (
                            token["token"].lower(),
                            section if tagger == taggers[0] else None,
                            entity,
                        )
                    )
    return tokens


def parse_utc_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC)
    except ValueError:
        return None


def epoch_hour(time):
    return int(time.timestamp() // 3600)


def strip_control_chars(text):
    return "".join(
        c for c in text or "" if c >= " " and c not in "\x7f\N{REPLACEMENT CHARACTER}"
    )


def escape_html(text):
    return "".join(
        {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}.get(c, c)
        for c in strip_control_chars(text)
    )


def highlight_terms(text, query):
    return re.sub(
        "[A-Za-z0-9]+",
        lambda match: f"<b>{match[0]}</b>" if match[0].lower() in query else match[0],
        escape_html(text),
    )


def url_encode(text):
    char_by_byte = {
        byte: chr(byte)
        for byte in range(128)
        if chr(byte).isalnum() or chr(byte) in ".-*_"
    } | {32: "+"}
    return "".join(
        char_by_byte.get(byte, f"%{byte:02X}")
        for byte in strip_control_chars(text).encode()
    )


def snippet(body, query):
    sentences = re.split(f"[.!?|][{ASCII_SPACE}]+", body or "", maxsplit=49)
    stems = [re.sub(r"(ing|es|s)\Z", "", word) for word in query]

    def score(sentence):
        length, lower = len(sentence), sentence.lower()
        return sum(
            (
                len(w) + length / (1 + length)
                if 20 <= length <= 250
                else 1 + length / (20 + length)
            )
            for w in stems
            if w in lower
        )

    scores = [score(sentence) for sentence in sentences]
    ranked = sorted(
        (i for i, value in enumerate(scores) if value > 0), key=lambda i: -scores[i]
    )
    limit = 100
    if not ranked:
        selected = [i for i, sentence in enumerate(sentences) if len(sentence) > 5][:2]
    elif len(sentences[ranked[0]]) >= 100:
        selected, limit = ranked[:1], 200
    else:
        candidates = [
            i
            for i in [*ranked[1:], ranked[0] + 1, 0]
            if i != ranked[0] and i < len(sentences)
        ]
        selected = ranked[:1] + candidates[:1]

    def truncate(sentence):
        if len(sentence) <= limit:
            return sentence
        last_space = sentence.rfind(" ", 0, limit)
        return sentence[: last_space if last_space > 0 else limit]

    return "...".join(truncate(sentences[i]).strip(TRIM_CHARS) for i in selected)


def strip_operators(text):
    text = (text or "").lower().translate(str.maketrans("()\"'?,.", " " * 7, "+[]"))
    terms = [
        w.replace(":", "") if w.endswith(":") else w.split(":")[":" in w]
        for w in text.split(" ")
    ]
    return " ".join(word for word in terms if word not in ("and", "or"))
