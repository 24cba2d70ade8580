"""Suffix-stripping rules for fourteen languages; English has a separate stemmer in `porter`.

The rules use the regions and main suffix classes of the published Snowball algorithms, but omit
their rarer special cases, so some stems differ. R1 is the region after the first consonant that
follows a vowel, R2 is the R1 of R1, and RV is roughly the region after the word's first syllable.
"""

from collections.abc import Sequence
from typing import NamedTuple


class Rule(NamedTuple):
    """Replace the longest suffix in `endings` that lies entirely past `region` and directly follows `after`.

    All three are regular expressions; the patterns in `endings` are separated by whitespace.
    """

    region: str
    endings: str
    replacement: str = ""
    after: str = ""


class Language(NamedTuple):
    """A stemmer definition: expand characters, apply the first matching rule of each step, then fold characters."""

    steps: Sequence[Sequence[Rule]]
    folded: tuple[str, str] = ("", "")
    spelled_out: Sequence[tuple[str, str]] = ()


def _r1(vowels: str) -> str:
    return f"[^{vowels}]*+[{vowels}]++[^{vowels}]"


def _r1_min_prefix_three(vowels: str) -> str:
    return f"(?>{_r1(vowels)}.??(?<=...))"


def _romance_regions(vowels: str) -> tuple[str, str, str]:
    rv = f"(?>.[^{vowels}]++[{vowels}]|[{vowels}]{{2,}}+[^{vowels}]|[^{vowels}][{vowels}].)"
    return _r1(vowels), _r1(vowels) * 2, rv


def _undouble(letters: str) -> Rule:
    return Rule("", rf"({letters})\2", "$2")


def _danish() -> Language:
    r1 = _r1_min_prefix_three("aeiouyæåø")
    consonant_pair_rules = [Rule(r1, "(?<=g)d (?<=[dgk])t")]
    inflections = "(?:e|en|er|et|ene|erne|ere|eren|eret|ende|erende|heden|hed)s? ethed ered erede erer heder"
    return Language(
        [
            [Rule(r1, inflections), Rule(r1, "s", after="[abcdfghjklmnoprtvyzå]")],
            consonant_pair_rules,
            [Rule("", "igst", "ig")],
            [Rule(r1, "ig lig elig els"), Rule(r1, "løst", "løs")],
            consonant_pair_rules,
            [_undouble("[bdfgklmnprst]")],
        ]
    )


def _norwegian() -> Language:
    r1 = _r1_min_prefix_three("aeiouyæåø")
    return Language(
        [
            [
                Rule(r1, "erte ert", "er"),
                Rule(
                    r1,
                    "as? es? edes? endes? enes? hetenes? ens? hetens? ers? ets? ande ane ar heter het ast",
                ),
                Rule(r1, "s", after="[bcdfghjlmnoprtvyz]|[^aeiouyæåø]k"),
            ],
            [Rule(r1, "t", after="[dv]")],
            [Rule(r1, "leg eleg ig eig lig elig els lov elov slov hetslov")],
        ]
    )


def _swedish() -> Language:
    r1 = _r1_min_prefix_three("aeiouyäåö")
    inflections = """as? es? ens? [aeo]rnas? ades? andes? arens? hetens? erns? [aeo]r ad at arne are aste?
        anden andet het heter heterna"""
    return Language(
        [
            [Rule(r1, inflections), Rule(r1, "s", after="[bcdfghjklmnoprtvy]")],
            [Rule(r1 + ".", "(?<=[dg])d (?<=n)n (?<=[dgkt])t")],
            [Rule(r1, "lig ig els"), Rule(r1, "t", after="lös|full")],
        ]
    )


def _german() -> Language:
    r1 = _r1_min_prefix_three("aeiouyäöü")
    r2 = _r1("aeiouyäöü") * 2
    return Language(
        [
            [
                Rule(r1, "(?<=nis)se[ns]? em ern er e en es"),
                Rule(r1, "s", after="[bdfghklmnrt]"),
            ],
            [Rule(r1, "en er est"), Rule(r1, "st", after="...[bdfghklmnt]")],
            [
                Rule(
                    r2,
                    "(?:(?<!e)ig)?(?:end|ung) (?<!e)(?:ig|ik|isch) (?:er|en)?(?:lich|heit) (?:lich|ig)?keit",
                )
            ],
        ],
        ("äöü", "aou"),
        [("ß", "ss")],
    )


def _dutch() -> Language:
    vowels = "aeiouyèäëïöüáéíóú"
    r1 = _r1_min_prefix_three(vowels)
    r2 = _r1(vowels) * 2
    consonant = f"[^{vowels}]"
    return Language(
        [
            [
                Rule(r1, "heden", "heid"),
                Rule(r1, "en ene", after=consonant),
                Rule(r1, "s se", after=f"[^{vowels}j]"),
            ],
            [Rule(r1, "e", after=consonant)],
            [Rule(r2, "heid", after="[^c]")],
            [Rule(r2, "(?:(?<!e)ig)?(?:end|ing) (?<!e)ig e?lijk baar bar")],
            [_undouble("[dkt]")],
            [Rule("", rf"([aeou])\2({consonant})", "$2$3", after=consonant)],
        ],
        ("äëïöüáéíóú", "aeiouaeiou"),
    )


def _french() -> Language:
    vowels = "aeiouyâàëéêèïîôûù"
    r1 = _r1(vowels)
    r2 = _r1(vowels) * 2
    rv = f"(?>[{vowels}]{{2}}.|par|col|tap|.[^{vowels}]*+[{vowels}])"
    tense = "(?:a|ai|aient|ais|ait|as|ez|iez|ions|ons|ont)"
    derivations = """(?:ance|ique|isme|able|iste)s? (?:ic)?(?:atrice|ateur|ation)s? (?:abil|ic|iv)?ités?
        (?:(?:ic)?at)?(?:if|ive)s? (?:(?:at)?iv|eus|abl|iqu)ements? eux euses?"""
    second_conjugation = f"""îmes ît îtes i ie ies ir ir{tense} irent is it
        iss(?:ai(?:ent|s|t)|ante?s?|es?|ent|i?ez|i?ons)"""
    first_conjugation = f"""ée?s? èrent er er{tense} i?ez
        e?(?:âmes|ât|âtes|as?|ai|aient|ais|ait|ante?s?|ass(?:es?|ent|iez|ions))"""
    return Language(
        [
            [
                Rule(r2, derivations),
                Rule(r2, "logies?", "log"),
                Rule(r2, "usions? utions?", "u"),
                Rule(r2, "ences?", "ent"),
                Rule(r1, "issements?", after=f"[^{vowels}]"),
                Rule(r1, "euses? eusements?", "eux"),
                Rule(rv, "amment"),
                Rule(rv, "emment", "ent"),
                Rule(rv, "ements?"),
                Rule("", "eaux", "eau"),
                Rule(r1, "aux", "al"),
                Rule(rv + ".", second_conjugation, after=f"[^{vowels}]"),
                Rule(rv, first_conjugation),
                Rule(r2, "ions"),
                Rule("", "s", after="[^aiouès]"),
            ],
            [Rule(r2, "ion", after="[st]"), Rule(rv, "ier ière", "i"), Rule(rv, "e")],
            [Rule("", "(?<=[eo]n)n (?<=et)t (?<=el|eil)l")],
        ],
        ("çéè", "cee"),
    )


def _spanish() -> Language:
    r1, r2, rv = _romance_regions("aeiouáéíóúü")
    derivations = """(?:anza|ic[oa]|ismo|[ai]ble|ista|os[oa]|[ai]miento)s?
        (?:ic)?(?:ador(?:as?|es)?|ación|aciones|antes?|ancias?) (?:abil|ic|iv)?idad(?:es)? (?:at)?iv[oa]s?
        (?:(?:at)?iv|os|ic|ad)amente (?:ante|[ai]ble)mente"""
    verb_suffixes = """[aei]r(?:ía(?:n|s|is|mos)?|á[ns]?|é|éis|emos)? (?:aba|ía|ara|iera|ase|iese)(?:n|s|is)? [ai]d[oa]s?
        [aei]d [ai]ste(?:is)? (?:a|ie)ron (?:[aá]|i[eé])ndo [áéí]r (?:a|e|i|ába|ía|ára|iéra|áse|iése)mos [ae][ns] ió
        ís [áé]is"""
    return Language(
        [
            [
                Rule(
                    rv,
                    "me se nos (?:se)?l[ao]s? les?",
                    after="i[eé]ndo|[aá]ndo|[aeiáéí]r",
                )
            ],
            [
                Rule(r2, derivations),
                Rule(r2, "logías?", "log"),
                Rule(r2, "ución uciones", "u"),
                Rule(r2, "encias?", "ente"),
                Rule(r1, "amente"),
                Rule(r2, "mente"),
                Rule(rv, "y(?:[ae][ns]?|eron|endo|o|ó|ais|amos)", after="u"),
                Rule(rv, verb_suffixes),
            ],
            [Rule(rv, "os a o á í ó (?:(?<=g)u)?[eé]")],
        ],
        ("áéíóú", "aeiou"),
    )


def _portuguese() -> Language:
    r1, r2, rv = _romance_regions("aeiouáéíóúâêôãõ")
    derivations = """(?:eza|ic[oa]|ismo|ista|os[oa]|[ai]mento|ante|ância)s? [áí]vel ador(?:as?|es)? ação ações
        (?:abil|ic|iv)?idades? (?:at)?iv[oa]s? (?:(?:at)?iv|os|ic|ad)amente (?:ante|[aí]vel)mente"""
    verb_suffixes = """[aei]r(?:ia[ms]?|íeis|íamos|ás?|a[ms]?|eis?|em|es|ão|des|e?mos)? [aei]ss(?:e[ms]?) [aei]stes?
        [ai]d[oa]s? [aei]ndo ava[ms]? ia[ms]? [áéí](?:reis|sseis|ramos) [áêí]ssemos (?:áv|í)(?:eis|amos) [aáei]mos
        [ae][ms] [ae]?is ei [eio]u"""
    return Language(
        [
            [
                Rule(r2, derivations),
                Rule(r2, "logias?", "log"),
                Rule(r2, "ução uções", "u"),
                Rule(r2, "ências?", "ente"),
                Rule(r1, "amente"),
                Rule(r2, "mente"),
                Rule(rv, "iras?", "ir", after="e"),
                Rule(rv, verb_suffixes),
                Rule(rv, "os a i o á í ó"),
            ],
            [Rule(rv, "(?:(?<=g)u|(?<=c)i)?[eéê] (?<=c)i"), Rule("", "ç", "c")],
        ]
    )


def _italian() -> Language:
    r1, r2, rv = _romance_regions("aeiouàèìòùé")
    derivations = """anz[ae] ic(?:[oiae]|h[ei]) ism[oi] [ai]bil[ei] ist[aeiàèì] os[oiae] atric[ei] ant[ei]
        (?:ic)?(?:azion|ator)[ei] (?:abil|ic|iv)?ità (?:(?:ic)?at)?iv[oiae] (?:(?:at)?iv|os|ic|abil)amente"""
    verb_suffixes = """[aei](?:mmo|re|rono|v(?:[aio]|amo|ano|ate)) [aiu]t[aeio]
        [ei]r(?:à|ò|anno|ai|ei|ebbe(?:ro)?|emm?o|est[ei]|ete) ass(?:e|ero|i|imo) essero ete ando end[aeio] [ao]no iamo
        isc(?:[aeio]|[ao]no) ar ir"""
    return Language(
        [
            [
                Rule(
                    rv,
                    "[cmstv]i gli l[aeio] ne sene (?:glie|[cmtv]e)(?:l[aeio]|ne)",
                    after="[ae]ndo|[aei]r",
                )
            ],
            [
                Rule(r2, derivations),
                Rule(r2, "logi[ae]", "log"),
                Rule(r2, "u[sz]ion[ei]", "u"),
                Rule(r2, "enz[ae]", "ente"),
                Rule(rv, "[ai]ment[oi]"),
                Rule(r1, "amente"),
                Rule(r2, "mente"),
                Rule(rv, verb_suffixes),
            ],
            [Rule(rv, "i?[aeioàèìòé]")],
            [Rule(rv, "h", after="[cg]")],
        ]
    )


def _romanian() -> Language:
    r1, r2, rv = _romance_regions("aeiouăâî")
    derivations = """[aiu]t[aăie]? (?:ic|iv|ant)(?:[aăie]|itate|it[ăa][țţ]i)? [ai]bil(?:[aăie]|itate|it[ăa][țţ]i)?
        oas[aăe] os o[sșş]i (?:ic)?[aăi]to(?:ri?|are) [ai]tiv[aăie]? [ai][țţ]iune ical[aăie]? itate it[ăa][tțţ]i"""
    verb_suffixes = """[aeiâ]re [iâ]nd[u]? ez[ie]? ează [eă]sc [eă][șş]t[ie] ească [ei]?a(?:m|i|[țţ]i|u) [ei]a
        [auiâ](?:[șş]i|ră(?:m|[țţ]i)?|se(?:m|[șş]i|ră(?:m|[țţ]i)?)?) [uâ]i"""
    return Language(
        [
            [
                Rule(r1, "ului ul"),
                Rule(r1, "aua", "a"),
                Rule(r1, "elor ele ea", "e"),
                Rule(r1, "iilor ilor iile ile iua iei iii ii", "i"),
                Rule(r1, "atei", "at"),
            ],
            [
                Rule(r2, "ism[ei]? ist[aăie]? i[șş]ti", "ist"),
                Rule(r2, derivations),
                Rule(rv + ".", verb_suffixes, after="[^aeioăâî]"),
                Rule(rv, "[ăeiâ]m [aeiâ][țţ]i (?:se)?se(?:i|m|[șş]i|ră(?:m|[țţ]i)?)?"),
            ],
            [Rule(rv, "a e i ie ă")],
        ],
        ("şţ", "șț"),
    )


def _russian() -> Language:
    vowels = "аеёиоуыэюя"
    r2 = _r1(vowels) * 2
    rv = f"[^{vowels}]*+[{vowels}]"
    adjective_suffix = "(?:[еиыо][ейм]|[иы]ми|[ео]го|[ео]му|[иы]х|[уюое]ю|[ая]я)"
    verb_suffixes = """(?<=[ая])(?:л[аио]?|н[аоы]?|[ей]те|й|ем|ет|ют|ть|ешь|нно) [иы]л[аио]? ен[аоы]? [еу]й(?:те)? ите
        [иы][мт] ят у[ею]т [иы]ть ишь у?ю"""
    noun_suffixes = (
        "[аеиоуыьюяй] [ео]в [иь][еюя] (?:и?я|а)(?:ми?|х) [еи]и и?е[йм] ий о[йм]"
    )
    return Language(
        [
            [Rule(rv, "ся сь")],
            [
                Rule(rv, "(?:(?<=[ая])|[иы])в(?:ши)?"),
                Rule(
                    rv, f"(?:(?<=[ая])(?:ем|нн|вш|ю?щ)|[иы]вш|ующ)?{adjective_suffix}"
                ),
                Rule(rv, verb_suffixes),
                Rule(rv, noun_suffixes),
            ],
            [Rule(rv, "и")],
            [Rule(r2, "ость?")],
            [Rule(rv, "ейше? ь")],
            [_undouble("н")],
        ],
        ("ё", "е"),
    )


def _finnish() -> Language:
    vowels = "aeiouyäö"
    r1, r2 = _r1(vowels), _r1(vowels) * 2
    case_suffixes = rf"""(?<=([{vowels}]))h?\2n (?<=i)(?:siin|den|tten) seen (?<=[^{vowels}][{vowels}])[aä] (?<=e)tt[aä]
        (?:t|ss|st|ll|lt|n)[aä] lle ksi ine n"""
    return Language(
        [
            [
                Rule(r1, "kin kaan kään k[oö] h[aä]n p[aä]", after=f"[nt{vowels}]"),
                Rule(r2, "sti"),
            ],
            [
                Rule(
                    r1,
                    "(?<!k)si ni ns[aä] mme nne (?<=[tn]a|ssa|lla)an (?<=[tn]ä|ssä|llä)än (?<=lle|ine)en",
                )
            ],
            [Rule(r1, case_suffixes)],
            [Rule(r2, "(?<!po)i?m[pm][iaä] ej[aä]")],
            [Rule(r1, f"[ij] (?<=[{vowels}])t")],
            [Rule(r1, rf"([{vowels}])\2", "$2")],
            [Rule(r1, "[aäei]", after=f"[^{vowels}]"), Rule(r1, "j", after="[ou]")],
            [_undouble("[kptslmnr]")],
        ]
    )


def _hungarian() -> Language:
    vowels = "aeiouáéíóöőúüű"
    r1 = f"(?>[{vowels}]++(?:cs|gy|ly|ny|sz|ty|zs|.)|[^{vowels}]++.)"
    case_suffixes = """b[ae]n? r[ae] n[ae]k v[ae]l [trb][óő]l h[oeö]z n[áé]l ig [aoeö]?t ért képp(?:en)? kor [uü]l v[áé]
        (?:[oea]n)?ként [ae]?st[uü]l [eoaö]?n"""
    possessive_suffixes = (
        "[uü]nk nk j?[uü]k [eoa]?m [oeaö]?d j?[ae] (?:j?[ae])?i(?:m|d|nk|t[oe]k|k)?"
    )
    # A stem-final a or e is lengthened before a suffix.
    vowel_shortening_rules = [Rule(r1, "á", "a"), Rule(r1, "é", "e")]
    return Language(
        [
            [
                Rule(r1, rf"([^{vowels}])\2(?:[ae]l|[áé])", "$2"),
                Rule(r1, case_suffixes),
            ],
            vowel_shortening_rules,
            [Rule(r1, "[öaoe]?k", after="[^uüin]")],
            vowel_shortening_rules,
            [Rule(r1, possessive_suffixes)],
        ]
    )


def _turkish() -> Language:
    vowel, high_vowel = "[aeıioöuü]", "[ıiuü]"
    r1 = _r1("aeıioöuü")
    return Language(
        [
            [
                Rule(
                    r1,
                    f"[dt]{high_vowel}r(?:l[ae]r)? y?m{high_vowel}ş y?[dt]{high_vowel}[mnk]? ys[ae][mnk]? y?ken s{high_vowel}n{high_vowel}z",
                )
            ],
            [
                Rule(
                    r1,
                    f"n?[dt][ae](?:n|ki)? (?:(?<={vowel})n)?{high_vowel}n y?l[ae] (?<={vowel})y{vowel} n?c[ae] [ae]",
                )
            ],
            [
                Rule(
                    r1,
                    f"{high_vowel}?[mn]{high_vowel}z {high_vowel}[mn] (?<={vowel})s{high_vowel} {high_vowel}",
                )
            ],
            [Rule(r1, "l[ae]r")],
            [Rule(r1, vowel)],
            [
                Rule("..", voiced, voiceless)
                for voiced, voiceless in zip("bcdğ", "pçtk")
            ],
        ],
        # Lowercasing the dotted capital I leaves a combining dot behind.
        ("\N{COMBINING DOT ABOVE}", ""),
    )


LANGUAGES = {
    "da": _danish(),
    "de": _german(),
    "es": _spanish(),
    "fi": _finnish(),
    "fr": _french(),
    "hu": _hungarian(),
    "it": _italian(),
    "nl": _dutch(),
    "no": _norwegian(),
    "pt": _portuguese(),
    "ro": _romanian(),
    "ru": _russian(),
    "sv": _swedish(),
    "tr": _turkish(),
}
