"""Detection rules for licences and rights statements.

Each rule has a label, a keyword and a regex. Patterns run on normalized text (lowercase words joined by single
spaces, so "Apache-2.0" becomes ``apache 2 0``) and match whole words only. The keyword is a prefilter: it must appear
in every match, and the regex runs only on texts that contain it. ``VERSION`` is a placeholder for the optional prefix
of a version number.
"""

from typing import NamedTuple

VERSION = "(?:version |ver |v ?)?"


class EvidenceType(NamedTuple):
    """The kind of evidence a rule provides. When matches overlap, the higher priority wins."""

    priority: int
    confidence: float


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    evidence: EvidenceType


NEGATION = EvidenceType(70, 0.0)
SPDX_TAG = EvidenceType(60, 1.0)
LICENSE_TEXT = EvidenceType(50, 0.95)
LICENSE_URL = EvidenceType(40, 0.9)
EXACT_NAME = EvidenceType(30, 0.85)
FAMILY_NAME = EvidenceType(20, 0.6)
HINT = EvidenceType(10, 0.3)

# Negation rules have no label. They only suppress licence names matched within their span.
NO_LABEL = ""
_ANY_NAME = "(?:the |an? )?(?:gnu )?(?:[al]?gpl(?:v[23]| VERSION[23](?: [01])?)?|mit|bsd|apache|mpl)(?: licen[sc]e)?"
_NEGATIONS = (
    (NO_LABEL, "licensed", f"(?:not|never|no longer) licensed under {_ANY_NAME}"),
    (NO_LABEL, "released", f"(?:not|never|no longer) released under {_ANY_NAME}"),
    (NO_LABEL, "covered", f"(?:not|no longer) covered by {_ANY_NAME}"),
    (NO_LABEL, "compatible", f"compatible with {_ANY_NAME}"),
    (NO_LABEL, "incompatible", f"incompatible with {_ANY_NAME}"),
    (
        NO_LABEL,
        "domain",
        "not (?:yet )?(?:been )?(?:placed |released |dedicated )?(?:in|into|to) the public domain",
    ),
)

_SPDX_TAGS = (
    ("agpl-3.0", "spdx", "spdx license identifier agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "spdx", "spdx license identifier apache 2 0"),
    ("bsd-2-clause", "spdx", "spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx", "spdx license identifier bsd 3 clause"),
    ("bsl-1.0", "spdx", "spdx license identifier bsl 1 0"),
    ("cc0", "spdx", "spdx license identifier cc0 1 0"),
    ("epl-2.0", "spdx", "spdx license identifier epl 2 0"),
    ("gpl-2.0", "spdx", "spdx license identifier gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", "spdx license identifier gpl 3 0(?: only| or later)?"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("lgpl-2.1", "spdx", "spdx license identifier lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", "spdx license identifier lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit-0", "spdx", "spdx license identifier mit 0"),
    ("mpl-2.0", "spdx", "spdx license identifier mpl 2 0"),
    ("unlicense", "spdx", "spdx license identifier unlicense"),
    ("zlib", "spdx", "spdx license identifier zlib"),
)

_BY_FSF = "licen[sc]e as published by the free software foundation (?:either )?version"
_LICENSE_TEXTS = (
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    ("agpl-3.0", "affero", f"gnu affero general public {_BY_FSF} 3"),
    (
        "agpl-3.0",
        "remote",
        "remote network interaction use with the gnu general public license",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("apache-2.0", "apache", "licensed under the apache licen[sc]e VERSION2(?: 0)?"),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "accompanying",
        "any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "busl-1.1",
        "anniversary",
        "effective on the change date or the fourth anniversary",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("gpl-1.0", "foundation", f"gnu general public {_BY_FSF} 1"),
    ("gpl-2.0", "foundation", f"gnu general public {_BY_FSF} 2"),
    ("gpl-3.0", "foundation", f"gnu general public {_BY_FSF} 3"),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", "library", f"gnu library general public {_BY_FSF} 2"),
    ("lgpl-2.1", "lesser", f"gnu lesser general public {_BY_FSF} 2(?: 1)?"),
    ("lgpl-3.0", "lesser", f"gnu lesser general public {_BY_FSF} 3"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "mit",
        "license",
        "(?:licensed|released|distributed|available) under (?:the terms of )?the mit license",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this (?:file|software) via any medium is strictly",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "this material may not be published broadcast rewritten or redistributed",
    ),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    (
        "public-domain",
        "government",
        "a work of the (?:united states|u s) (?:federal )?government",
    ),
    (
        "sspl-1.0",
        "functionality",
        "make the functionality of the program or a modified version available to third",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
)

_LICENSE_URLS = (
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cecill", "cecill", "cecill info(?: licences)?"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl", "lgpl", "gnu org licenses lgpl"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl-1.1", "ofl", "scripts sil org ofl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("w3c", "w3", "w3 org consortium legal (?:2015 )?copyright software"),
)

_ATTRIBUTION = "(?:creative commons )?attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_EXACT_NAMES = (
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd)(?: licen[sc]e)?"),
    ("afl", "academic", "academic free licen[sc]e"),
    (
        "agpl-3.0",
        "affero",
        "(?:gnu )?affero (?:general public licen[sc]e|gpl) VERSION3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl VERSION3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-1.1", "apache", "apache (?:software )?licen[sc]e VERSION1 1"),
    ("apache-2.0", "apache", "apache (?:software )?licen[sc]e VERSION2(?: 0)?"),
    ("apache-2.0", "apache", "apache VERSION2(?: 0)? licen[sc]ed?"),
    ("apache-2.0", "apache", "(?:licen[sc]e|under(?: the)?) apache VERSION2 0"),
    ("apsl", "apple", "apple public source licen[sc]e"),
    ("artistic-2.0", "artistic", "artistic (?:licen[sc]e )?VERSION2 0"),
    ("beerware", "ware", "beer ware licen[sc]e"),
    ("blueoak-1.0", "oak", "blue oak model licen[sc]e"),
    (
        "bsd-2-clause",
        "bsd",
        "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[sc]e)?",
    ),
    ("bsd-2-clause", "bsd", "simplified bsd licen[sc]e"),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e"),
    (
        "bsd-3-clause",
        "bsd",
        "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[sc]e)?",
    ),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd licen[sc]e"),
    (
        "bsd-4-clause",
        "bsd",
        "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[sc]e)?",
    ),
    ("bsd-4-clause", "bsd", "(?:original|old) bsd licen[sc]e"),
    ("bsl-1.0", "boost", "boost software licen[sc]e"),
    ("busl-1.1", "business", "business source licen[sc]e"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("cc-by", "cc", "cc by VERSION[1-4] [05]"),
    ("cc-by", "commons", "creative commons attribution"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by",
        "commons",
        "creative commons (?:atribución|reconocimiento|paternité|attribuzione)",
    ),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nc", "attribution", f"{_ATTRIBUTION} {_NC}"),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    ("cc-by-nc", "commerciale", f"{_ATTRIBUTION} pas d[ ’]utilisation commerciale"),
    (
        "cc-by-nc",
        "nocomercial",
        "(?:creative commons )?(?:atribución|reconocimiento) nocomercial",
    ),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"{_ATTRIBUTION} {_NC} {_ND}"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"{_ATTRIBUTION} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "attribution", f"{_ATTRIBUTION} {_ND}"),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "attribution", f"{_ATTRIBUTION} {_SA}"),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", f"{_ATTRIBUTION} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "compartirigual",
        "(?:creative commons )?(?:atribución|reconocimiento) compartirigual",
    ),
    (
        "cc0",
        "cc0",
        "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cddl", "distribution", "common development and distribution licen[sc]e"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data license agreement) sharing"),
    (
        "cecill",
        "cecill",
        "licence cecill|cecill(?: [bc])? (?:free software )?licen[sc]e",
    ),
    ("commons-clause", "commons", "commons clause license condition"),
    ("cpal-1.0", "attribution", "common public attribution licen[sc]e"),
    ("cpl-1.0", "license", "common public license"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl-2.0", "educational", "educational community licen[sc]e"),
    ("edl-1.0", "eclipse", "eclipse distribution licen[sc]e"),
    ("elastic-2.0", "elastic", "elastic licen[sc]e VERSION2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[sc]e VERSION1 0"),
    ("epl-2.0", "eclipse", "eclipse public licen[sc]e VERSION2 0"),
    ("epl-2.0", "epl", "epl 2 0 licen[sc]e"),
    ("etalab", "ouverte", "licence ouverte (?:open licence|etalab|VERSION2 0)"),
    ("eupl", "union", "european union public licen[sc]e"),
    ("eupl", "eupl", "eupl VERSION1 [012]"),
    ("fal", "art", "free art licen[sc]e|licence art libre"),
    ("ftl", "freetype", "freetype (?:project )?licen[sc]e"),
    ("gfdl", "gnu", "gnu free documentation licen[sc]e"),
    ("gpl-2.0", "gnu", "gnu general public licen[sc]e (?:gpl )?VERSION2(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl VERSION2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-2.0", "gnu", "version 2 of the gnu general public licen[sc]e"),
    ("gpl-3.0", "gnu", "gnu general public licen[sc]e (?:gpl )?VERSION3(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl VERSION3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-3.0", "gnu", "version 3 of the gnu general public licen[sc]e"),
    ("hippocratic", "hippocratic", "hippocratic licen[sc]e"),
    ("hpnd", "disclaimer", "historical permission notice and disclaimer"),
    ("ipl-1.0", "ibm", "ibm public licen[sc]e"),
    ("isc", "isc", "isc licen[sc]ed?"),
    (
        "lgpl-2.0",
        "library",
        "(?:gnu )?library general public licen[sc]e(?: VERSION2(?: 0)?)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        "(?:gnu )?lesser general public licen[sc]e (?:lgpl )?VERSION2(?: 1)?",
    ),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl VERSION2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2(?: 1)?"),
    (
        "lgpl-3.0",
        "lesser",
        "(?:gnu )?lesser general public licen[sc]e (?:lgpl )?VERSION3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl VERSION3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lppl", "latex", "latex project public licen[sc]e"),
    ("mit", "expat", "expat licen[sc]e"),
    ("mit-0", "attribution", "mit no attribution(?: licen[sc]e)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e VERSION1 1"),
    ("mpl-1.1", "mpl", "mpl VERSION1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e VERSION2(?: 0)?"),
    ("mpl-2.0", "mpl", "mpl VERSION2 0"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "reciprocal", "microsoft reciprocal licen[sc]e"),
    ("mulan-psl", "mulan", "mulan (?:permissive software licen[sc]e|psl)"),
    ("ncsa", "ncsa", "ncsa open source licen[sc]e"),
    ("npl", "netscape", "netscape public licen[sc]e"),
    ("odbl", "database", "open database licen[sc]e"),
    ("odc-by", "commons", "open data commons attribution licen[sc]e"),
    ("odc-by", "odc", "odc by"),
    ("ofl-1.1", "font", "(?:sil )?open font licen[sc]e"),
    ("ogl", "government", "open government licen[sc]e"),
    ("openldap", "openldap", "openldap public licen[sc]e"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("osl", "license", "open software license VERSION[123] [01]"),
    ("pddl", "dedication", "public domain dedication (?:and )?licen[sc]e"),
    ("php", "php", "php licen[sc]e VERSION3(?: 01?)?"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business|perimeter|free trial)",
    ),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("psf", "python", "python software foundation licen[sc]e"),
    ("psf", "psf", "psf licen[sc]e"),
    (
        "public-domain",
        "domain",
        "(?:placed|released|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "(?:creative commons )?public domain mark"),
    ("qpl-1.0", "license", "q public license"),
    ("ruby", "ruby", "ruby licen[sc]e|under the same terms as ruby"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?licen[sc]e"),
    ("sspl-1.0", "server", "server side public licen[sc]e"),
    ("unicode", "unicode", "unicode (?:inc )?licen[sc]e"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", "universal permissive licen[sc]e"),
    ("vim", "vim", "vim licen[sc]e"),
    (
        "w3c",
        "w3c",
        "w3c (?:software (?:and document )?(?:notice and )?|document )licen[sc]e",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "(?:mit )?x11 licen[sc]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e"),
    ("zpl", "zope", "zope public licen[sc]e"),
)

# Generic names of the four most common licence families. Reports count every occurrence, including suppressed ones.
BASE_PHRASES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

_FAMILY_NAMES = (
    *BASE_PHRASES,
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[sc]e|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("apache", "apache", "apache (?:software licen[sc]e|licence|licen[sc]ed)"),
    ("artistic", "perl", "perl artistic licen[sc]e"),
    ("bsd", "bsd", "bsd (?:style |like )?licen[sc]ed?"),
    ("cddl", "cddl", "cddl"),
    (
        "creative-commons",
        "commons",
        "creative commons (?:licen[sc]e[sd]?|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "gnu", "gnu (?:general public licence|public licen[sc]e|gpl)"),
    ("gpl", "gpl", "gpl licen[sc]ed?|under (?:the )?gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("lgpl", "lesser", "(?:gnu )?lesser (?:gnu )?(?:general public licen[sc]e|gpl)"),
    ("lgpl", "lgpl", "lgpl"),
    ("mit", "licence", "mit licence|licence mit"),
    ("mit", "license", "mit style license|license mit"),
    ("mit", "licensed", "mit licensed|licensed under mit"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("proprietary", "agreement", "end user licen[sc]e agreement"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
)

_HINTS = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos l?os (?:derechos|direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "[Вв]се права защищены"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("no-ai-training", "mining", "rights (?:for|of|to) text and data mining"),
    (
        "no-ai-training",
        "train",
        "not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
    ("no-redistribution", "redistribute", "(?:do|may) not (?:copy or )?redistribute"),
    (
        "non-commercial",
        "commercial",
        "non commercial (?:use|purposes) only|not for commercial use",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

RULES = tuple(
    Rule(label, keyword, pattern.replace("VERSION", VERSION), evidence)
    for evidence, signatures in (
        (NEGATION, _NEGATIONS),
        (SPDX_TAG, _SPDX_TAGS),
        (LICENSE_TEXT, _LICENSE_TEXTS),
        (LICENSE_URL, _LICENSE_URLS),
        (EXACT_NAME, _EXACT_NAMES),
        (FAMILY_NAME, _FAMILY_NAMES),
        (HINT, _HINTS),
    )
    for label, keyword, pattern in signatures
)
