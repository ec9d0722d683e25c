"""Signature rules for detecting license notices.

Patterns match whole words in normalized text (lowercase words joined by single spaces), so ``CC BY-NC 4.0``
becomes ``cc by nc 4 0``. Labels follow SPDX identifiers where available.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A regular expression for one notice. Every match must contain one of the ``keywords`` as a whole word.

    A rule without a ``label`` identifies no license and only suppresses overlapping detections.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _build_rule_tier(
    priority: int, confidence: float, *signatures: tuple[str | None, str, str]
) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, tuple(keywords.split()), regex, priority, confidence)
        for label, keywords, regex in signatures
    )


_LICENSE = "licen[sc]e"
_VERSION = "(?:version |ver |v ?)?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_PUBLISHED = "(?:as published by the free software foundation (?:either )?)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"
_GNU_SITE = "gnu org (?:licenses|copyleft) (?:old licenses )?"
_TAG = "spdx license identifier"
_GRANTED = "(?:licen[sc]ed|released|distributed|published|available) under"

# The three phrases commonly used to count license notices. They come first, so their indexes are 0, 1 and 2.
BASE_RULES = _build_rule_tier(
    1,
    0.5,
    ("cc-by", "cc", "cc by"),
    ("gpl", "license", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# License families and terms of use, mentioned without a version.
_FAMILY_RULES = _build_rule_tier(
    1,
    0.6,
    ("agpl", "affero", _AGPL),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:under the(?: terms of the)?|perl) artistic {_LICENSE}",
    ),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("cc", "commons", f"creative commons {_LICENSE}"),
    ("cc", "reserved", "some rights reserved"),
    ("cc-by", "commons", _CC),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|atribución|reconocimiento|paternité|attribuzione)",
    ),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", f"{_LICENSE} cecill|cecill {_LICENSE}"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "union", f"european union public {_LICENSE}"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "gfdl fdl", "(?:under the|gnu) g?fdl"),
    ("gpl", "gnu", f"gnu (?:general )?public {_LICENSE}"),
    ("gpl", "gpl", f"(?:under the|gnu) gpl|gpl {_LICENSE}d?"),
    ("gpl", "générale", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de gnu)?"),
    ("lgpl", "lesser library", _LGPL),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    (
        "no-ai-training",
        "train training",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:is prohibited|rights are reserved)",
    ),
    (
        "no-redistribution",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-redistribution",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,8} prohibited",
    ),
    ("no-redistribution", "redistribute", "do not (?:copy or )?redistribute"),
    ("no-redistribution", "interdite", "(?:toute )?reproduction (?:est )?interdite"),
    ("no-redistribution", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    ("no-redistribution", "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|image) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "dieses werk ist gemeinfrei"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "reservados", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", "förbehållna", "alla rättigheter förbehållna"),
)

# Specific licenses, matched by name.
_NAME_RULES = _build_rule_tier(
    2,
    0.8,
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl-3.0", "affero", f"{_AGPL} {_PUBLISHED}{_VERSION}3"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl(?:v?| {_VERSION})3"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION}2(?: 0)? {_LICENSE}|{_GRANTED} (?:the )?apache {_VERSION}2(?: 0)?",
    ),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2 0"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("cc-by-2.0", "cc commons", f"(?:cc by|{_CC}) 2 0"),
    ("cc-by-2.5", "cc commons", f"(?:cc by|{_CC}) 2 5"),
    ("cc-by-3.0", "cc commons", f"(?:cc by|{_CC}) 3 0"),
    ("cc-by-4.0", "cc commons", f"(?:cc by|{_CC}) 4 0"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0-1.0", "cc0", f"cc0 (?:1 0|{_LICENSE}|public domain)|under (?:the |a )?cc0"),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION}1 0"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        "(?:cdla|community data license agreement) sharing",
    ),
    ("cpl-1.0", "license licence", f"common public {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|under the epl) {_VERSION}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|under the epl) {_VERSION}2 0",
    ),
    ("etalab-2.0", "ouverte", "licence ouverte (?:etalab|(?:version )?2 0)"),
    (
        "eupl-1.2",
        "eupl union",
        f"(?:eupl|european union public {_LICENSE}) {_VERSION}1 2",
    ),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("gfdl-1.2", "documentation", f"free documentation {_LICENSE} {_VERSION}1 2"),
    ("gfdl-1.3", "documentation", f"free documentation {_LICENSE} {_VERSION}1 3"),
    ("gpl-1.0", "license licence", f"{_GPL} {_PUBLISHED}(?:version |v ?)1"),
    ("gpl-2.0", "license licence", f"{_GPL} {_PUBLISHED}{_VERSION}2"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gpl(?:v?| {_VERSION})2"),
    ("gpl-2.0", "license licence", f"version 2 of the {_GPL}"),
    ("gpl-3.0", "license licence", f"{_GPL} {_PUBLISHED}{_VERSION}3"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gpl(?:v?| {_VERSION})3"),
    ("gpl-3.0", "license licence", f"version 3 of the {_GPL}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("lgpl-2.0", "lesser library", f"{_LGPL} {_PUBLISHED}{_VERSION}2"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_PUBLISHED}{_VERSION}2 1"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl(?:v?| {_VERSION})2 1"),
    ("lgpl-3.0", "lesser library", f"{_LGPL} {_PUBLISHED}{_VERSION}3"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl(?:v?| {_VERSION})3"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "mit", f"mit (?:x11 |expat |style )?{_LICENSE}d?"),
    ("mit", "mit", f"{_GRANTED} (?:the )?mit|licen(?:se|ce|cia) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit-0", "mit", "mit no attribution"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2 0"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl-2.0", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("ofl-1.1", "font ofl", f"open font {_LICENSE}|sil ofl"),
    ("ogl", "government", f"open government {_LICENSE}"),
    (
        "openrail",
        "openrail",
        f"(?:creativeml |bigscience )?openrail(?: m)?(?: {_LICENSE})?",
    ),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("osl-3.0", "license licence", f"open software {_LICENSE} {_VERSION}3 0"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "php-3.01",
        "php",
        f"version 3 01 of the php {_LICENSE}|php {_LICENSE} {_VERSION}3 01",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("public-domain", "domain", "public domain mark(?: 1 0)?"),
    ("ruby", "ruby", f"under the (?:same terms as ruby|ruby {_LICENSE})"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document |notice and )?|document ){_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# URLs of license texts.
_URL_RULES = _build_rule_tier(
    3,
    0.9,
    ("agpl-3.0", "agpl", f"{_GNU_SITE}agpl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", f"{_OSI_SITE} apache 2 0"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-3.0", "creativecommons", f"{_CC_SITE} by 3 0"),
    ("cc-by-4.0", "creativecommons", f"{_CC_SITE} by 4 0"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", f"{_GNU_SITE}fdl"),
    ("gpl", "gpl", f"{_GNU_SITE}gpl"),
    ("gpl-2.0", "gpl", f"{_GNU_SITE}gpl 2 0"),
    ("gpl-3.0", "gpl", f"{_GNU_SITE}gpl 3 0"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("lgpl", "lgpl", f"{_GNU_SITE}lgpl"),
    ("lgpl-2.1", "lgpl", f"{_GNU_SITE}lgpl 2 1"),
    ("lgpl-3.0", "lgpl", f"{_GNU_SITE}lgpl 3 0"),
    ("mit", "mit", f"{_OSI_SITE} mit|mit license org"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl-1.1", "ofl", "scripts sil org ofl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
)

# Sentences unique to the text of a license.
_LICENSE_TEXT_RULES = _build_rule_tier(
    4,
    0.95,
    (
        "agpl-3.0",
        "copyleft",
        "copyleft license for software and other kinds of works specifically designed",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "gpl-2.0",
        "licenses",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license",
    ),
    ("gutenberg", "gutenberg", "under the terms of the project gutenberg license"),
    (
        "hpnd",
        "fee",
        "distribute (?:and sell )?this software and its documentation for any purpose and without fee",
    ),
    (
        "isc",
        "fee",
        "and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "ogl",
        "sector",
        "contains public sector information licensed under the open government licence",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = _build_rule_tier(
    5,
    1.0,
    ("0bsd", "spdx", f"{_TAG} 0bsd"),
    ("agpl-3.0", "spdx", f"{_TAG} agpl 3 0"),
    ("apache-2.0", "spdx", f"{_TAG} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_TAG} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_TAG} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_TAG} bsl 1 0"),
    ("cc-by-4.0", "spdx", f"{_TAG} cc by 4 0"),
    ("cc-by-sa", "spdx", f"{_TAG} cc by sa"),
    ("cc0-1.0", "spdx", f"{_TAG} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_TAG} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_TAG} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_TAG} gpl 3 0"),
    ("isc", "spdx", f"{_TAG} isc"),
    ("lgpl-2.1", "spdx", f"{_TAG} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_TAG} lgpl 3 0"),
    ("mit", "spdx", f"{_TAG} mit"),
    ("mit-0", "spdx", f"{_TAG} mit 0"),
    ("mpl-2.0", "spdx", f"{_TAG} mpl 2 0"),
    ("unlicense", "spdx", f"{_TAG} unlicense"),
    ("zlib", "spdx", f"{_TAG} zlib"),
)

# Phrases that mention a license without granting it. Each pattern includes the first word of the license name,
# so that it overlaps and suppresses that detection.
_NEGATION_RULES = _build_rule_tier(
    6,
    0.0,
    (None, "under", f"(?:not|no longer) {_GRANTED} (?:the |an? )?(?:gnu )?[^ ]+"),
    (
        None,
        "compatible incompatible",
        "(?:in)?compatible with (?:the |an? )?(?:gnu )?[^ ]+",
    ),
)

RULES = (
    BASE_RULES
    + _FAMILY_RULES
    + _NAME_RULES
    + _URL_RULES
    + _LICENSE_TEXT_RULES
    + _SPDX_TAG_RULES
    + _NEGATION_RULES
)
