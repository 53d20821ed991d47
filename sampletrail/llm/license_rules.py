"""License detection signatures, in descending priority order.

A signature is ``(label, keyword, pattern)``. Patterns match normalized text (lowercase words joined by single
spaces), so punctuation, comment markers and line breaks are ignored, and "GPL-3.0" becomes ``gpl 3 0``. The
keyword is a prefilter: it is a whole word in every match, and a pattern only runs on texts that contain it.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. An empty ``label`` marks a false positive that resembles a license statement."""

    label: str
    keyword: str
    pattern: str
    kind: str
    confidence: float


LICENSE_PATTERN = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
SPDX = "spdx license identifier"
FSF_CLAUSE = "as published by the free software foundation (?:either )?version"
ONLY_OR_LATER = "(?: only| or later)?"
CC = "creative commons attribution"
CC_VERSION = "(?: [1-4] [05])?"
NC = "non ?commercial"
ND = "no ?deriv(?:ative works|atives|s)"
SA = "share ?alike"

NEGATION_SIGNATURES = (
    (
        "",
        "gpl",
        f"not (?:licensed|released|distributed|covered) (?:under|by) the (?:gnu )?gpl(?: {VERSION_PREFIX}[23](?: 0)?)?",
    ),
    (
        "",
        "bsd",
        f"not (?:licensed|released|distributed|covered) (?:under|by) (?:the|a) bsd {LICENSE_PATTERN}",
    ),
    (
        "",
        "domain",
        "(?:not|never) (?:yet )?(?:(?:placed|released) )?in(?:to)? the public domain",
    ),
    (
        "",
        "commons",
        f"not (?:licensed|released|available) under (?:a|any|the) creative commons {LICENSE_PATTERN}",
    ),
    ("", "compatible", "gpl compatible|compatible with the (?:gnu )?gpl"),
    ("", "incompatible", "gpl incompatible|incompatible with the (?:gnu )?gpl"),
)

TAG_SIGNATURES = (
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0{ONLY_OR_LATER}"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0{ONLY_OR_LATER}"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1{ONLY_OR_LATER}"),
    ("lgpl-2.0", "spdx", f"{SPDX} lgpl 2 0{ONLY_OR_LATER}"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0{ONLY_OR_LATER}"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0{ONLY_OR_LATER}"),
    ("gpl-1.0", "spdx", f"{SPDX} gpl 1 0{ONLY_OR_LATER}"),
    ("gfdl", "spdx", f"{SPDX} gfdl 1 [123]{ONLY_OR_LATER}"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("apache-1.1", "spdx", f"{SPDX} apache 1 1"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{SPDX} bsd 4 clause"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("x11", "spdx", f"{SPDX} x11"),
    ("ncsa", "spdx", f"{SPDX} ncsa"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("openssl", "spdx", f"{SPDX} openssl"),
    ("curl", "spdx", f"{SPDX} curl"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("epl-1.0", "spdx", f"{SPDX} epl 1 0"),
    ("artistic-2.0", "spdx", f"{SPDX} artistic 2 0"),
    ("psf", "spdx", f"{SPDX} (?:psf|python) 2 0"),
    ("elastic-2.0", "spdx", f"{SPDX} elastic 2 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
    ("custom", "spdx", rf"{SPDX} licenseref \S+"),
)

PASSAGE_SIGNATURES = (
    (
        "agpl-3.0",
        "affero",
        f"gnu affero general public {LICENSE_PATTERN} {FSF_CLAUSE} 3",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "designed to ensure cooperation with the community in the case of network server",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"gnu lesser general public {LICENSE_PATTERN} {FSF_CLAUSE} 3",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"gnu lesser general public {LICENSE_PATTERN} {FSF_CLAUSE} 2 1",
    ),
    (
        "lgpl-2.0",
        "library",
        f"gnu library general public {LICENSE_PATTERN} {FSF_CLAUSE} 2",
    ),
    ("gpl-3.0", "gnu", f"gnu general public {LICENSE_PATTERN} {FSF_CLAUSE} 3"),
    ("gpl-2.0", "gnu", f"gnu general public {LICENSE_PATTERN} {FSF_CLAUSE} 2"),
    ("gpl-1.0", "gnu", f"gnu general public {LICENSE_PATTERN} {FSF_CLAUSE} 1"),
    (
        "gpl-3.0",
        "copyleft",
        f"gnu general public {LICENSE_PATTERN} is a free copyleft {LICENSE_PATTERN} for software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception",
        "independent",
        "give you permission to link this library with independent modules",
    ),
    (
        "fsfap",
        "royalty",
        "copying and distribution of this file with or without modification are permitted in any "
        "medium without royalty",
    ),
    (
        "apache-2.0",
        "asf",
        f"licensed to the apache software foundation asf under one or more contributor {LICENSE_PATTERN}",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "bsl-1.0",
        "organization",
        "granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "font",
        "granted free of charge to any person obtaining a copy of the font software",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "isc",
        "fee",
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
        "without fee",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        f"no express or implied {LICENSE_PATTERN}s to any party s patent rights are granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {LICENSE_PATTERN}(?: v 2 0)?",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    (
        "ms-pl",
        "governs",
        f"this {LICENSE_PATTERN} governs use of the accompanying software",
    ),
    (
        "artistic-1.0",
        "semblance",
        "the copyright holder maintains some semblance of artistic control",
    ),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5 programming language system)? itself",
    ),
    (
        "cecill",
        "cecill",
        f"this software is governed by the cecill(?: [bc])? {LICENSE_PATTERN} under french law",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "busl-1.1",
        "licensor",
        "licensor may make an additional use grant above permitting limited production use",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "sell",
        f"the {LICENSE_PATTERN} does not grant to you the right to sell the software",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        "medium",
        f"permits (?:any |unrestricted )?{NC} use distribution and reproduction in any medium",
    ),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
    (
        "proprietary",
        "reproduced",
        r"no part of this \S+ may be (?:used or )?reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,10}? prohibited",
    ),
    (
        "proprietary",
        "broadcast",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "secrets", "contains (?:valuable )?trade secrets (?:of|and)"),
    (
        "no-ai-training",
        "mining",
        "rights (?:are reserved including those )?for text and data mining",
    ),
    (
        "no-ai-training",
        "train",
        "(?:may|must|shall) not be used to train (?:any |an? )?(?:ai|artificial|machine)",
    ),
    (
        "no-ai-training",
        "training",
        "(?:may|must|shall) not be used for (?:ai|machine learning|model) training",
    ),
)

URL_SIGNATURES = (
    (
        "cc-by-nc-nd",
        "creativecommons",
        f"creativecommons org licenses by (?:nc nd|nd nc){CC_VERSION}",
    ),
    (
        "cc-by-nc-sa",
        "creativecommons",
        f"creativecommons org licenses by nc sa{CC_VERSION}",
    ),
    ("cc-by-nc", "creativecommons", f"creativecommons org licenses by nc{CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"creativecommons org licenses by nd{CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"creativecommons org licenses by sa{CC_VERSION}"),
    ("cc-by", "creativecommons", f"creativecommons org licenses by{CC_VERSION}"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource", "opensource org licenses? isc(?: license)?"),
    ("zlib", "opensource", "opensource org licenses? zlib(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsd-3-clause", "eclipse", "eclipse org org documents edl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("psf", "python", "python org (?:psf|[23]) license"),
    ("php", "php", "php net license"),
    ("lppl", "latex", "latex project org lppl"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("ofl", "openfontlicense", "openfontlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("w3c", "w3", "w3 org (?:consortium legal|copyright)"),
    ("unlicense", "unlicense", "unlicense org"),
    ("polyform", "polyformproject", "polyformproject org licenses"),
)

NAME_SIGNATURES = (
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:general public {LICENSE_PATTERN}|gpl) {VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)?{ONLY_OR_LATER}"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser (?:general public {LICENSE_PATTERN}|gpl) {VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)?{ONLY_OR_LATER}"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:general public {LICENSE_PATTERN}|gpl) {VERSION_PREFIX}2 1",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION_PREFIX}2 1{ONLY_OR_LATER}"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-2.0", "library", f"(?:gnu )?library general public {LICENSE_PATTERN}"),
    ("lgpl-2.0", "lgpl", f"lgpl {VERSION_PREFIX}2(?: 0)?{ONLY_OR_LATER}"),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?general public {LICENSE_PATTERN} (?:gpl )?{VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {LICENSE_PATTERN}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {VERSION_PREFIX}3(?: 0)?{ONLY_OR_LATER}"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?general public {LICENSE_PATTERN} (?:gpl )?{VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {LICENSE_PATTERN}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {VERSION_PREFIX}2(?: 0)?{ONLY_OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gfdl", "documentation", f"gnu free documentation {LICENSE_PATTERN}"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{LICENSE_PATTERN} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE_PATTERN}d?|(?:under|{LICENSE_PATTERN}) apache {VERSION_PREFIX}2 0",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX}1 1",
    ),
    ("mit-0", "mit", f"mit no attribution|mit 0 {LICENSE_PATTERN}"),
    (
        "mit",
        "mit",
        f"(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |an )?mit(?: {LICENSE_PATTERN})?",
    ),
    ("mit", "expat", f"expat {LICENSE_PATTERN}"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "mit", "(?:sous licence|licencia|licença|licenza) mit"),
    ("x11", "x11", f"(?:mit )?x11 {LICENSE_PATTERN}"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE_PATTERN})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {LICENSE_PATTERN})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE_PATTERN}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE_PATTERN})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE_PATTERN}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE_PATTERN}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE_PATTERN})?|original bsd {LICENSE_PATTERN}",
    ),
    ("isc", "isc", f"isc {LICENSE_PATTERN}d?"),
    ("zlib", "zlib", f"zlib(?: libpng)? {LICENSE_PATTERN}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE_PATTERN}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE_PATTERN}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_PATTERN}"),
    ("openssl", "openssl", f"openssl {LICENSE_PATTERN}"),
    ("openldap", "openldap", f"openldap public {LICENSE_PATTERN}"),
    ("psf", "python", f"python software foundation {LICENSE_PATTERN}"),
    ("psf", "psf", f"psf {LICENSE_PATTERN}"),
    ("php", "php", f"php {LICENSE_PATTERN}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE_PATTERN}"),
    ("vim", "vim", f"vim {LICENSE_PATTERN}"),
    ("zpl", "zope", f"zope public {LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document |software and document )(?:notice and )?{LICENSE_PATTERN}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE_PATTERN}"),
    ("upl", "permissive", f"universal permissive {LICENSE_PATTERN}"),
    ("afl", "academic", f"academic free {LICENSE_PATTERN}"),
    ("ecl", "educational", f"educational community {LICENSE_PATTERN}"),
    ("blueoak", "oak", f"blue oak model {LICENSE_PATTERN}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {LICENSE_PATTERN}|psl)"),
    (
        "artistic-2.0",
        "artistic",
        f"artistic {LICENSE_PATTERN} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "artistic-1.0",
        "artistic",
        f"artistic {LICENSE_PATTERN} {VERSION_PREFIX}1 0|perl artistic {LICENSE_PATTERN}",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"mozilla public {LICENSE_PATTERN} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE_PATTERN} {VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX}1 1"),
    ("npl", "netscape", f"netscape public {LICENSE_PATTERN}"),
    (
        "epl-2.0",
        "eclipse",
        f"eclipse public {LICENSE_PATTERN} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("epl-2.0", "epl", f"epl {VERSION_PREFIX}2 0"),
    (
        "epl-1.0",
        "eclipse",
        f"eclipse public {LICENSE_PATTERN} {VERSION_PREFIX}1(?: 0)?",
    ),
    ("epl-1.0", "epl", f"epl {VERSION_PREFIX}1 0"),
    ("cpl", "common", f"common public {LICENSE_PATTERN}"),
    ("cpal", "attribution", f"common public attribution {LICENSE_PATTERN}"),
    ("ipl", "ibm", f"ibm public {LICENSE_PATTERN}"),
    ("cddl", "development", f"common development and distribution {LICENSE_PATTERN}"),
    ("cddl", "cddl", f"cddl (?:{VERSION_PREFIX}1 [01]|header start)"),
    ("apsl", "apple", f"apple public source {LICENSE_PATTERN}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {LICENSE_PATTERN}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE_PATTERN}"),
    ("osl", "software", f"open software {LICENSE_PATTERN} {VERSION_PREFIX}[123] [01]"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE_PATTERN}"),
    ("qpl", "q", f"q public {LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_PATTERN}"),
    ("eupl", "european", f"european union public {LICENSE_PATTERN}"),
    ("eupl", "eupl", f"eupl {VERSION_PREFIX}1 [012]|licensed under the eupl"),
    (
        "cecill",
        "cecill",
        f"cecill(?: [bc])? (?:free software )?{LICENSE_PATTERN}|licence cecill",
    ),
    ("lppl", "latex", f"latex project public {LICENSE_PATTERN}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_PATTERN}"),
    ("ofl", "ofl", f"ofl {VERSION_PREFIX}1 1"),
    ("ufl", "ubuntu", f"ubuntu font {LICENSE_PATTERN}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {LICENSE_PATTERN}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("cc-by-nc-nd", "cc", f"cc by (?:nc nd|nd nc){CC_VERSION}"),
    ("cc-by-nc-nd", "commons", f"{CC} {NC} {ND}{CC_VERSION}"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-nd",
        "commerciale",
        r"attribution pas d(?: |’)utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-nd",
        "nocomercial",
        "(?:atribución|reconocimiento) nocomercial sin(?:obra)?derivadas?",
    ),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{CC_VERSION}"),
    ("cc-by-nc-sa", "commons", f"{CC} {NC} {SA}{CC_VERSION}"),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-sa",
        "commerciale",
        r"attribution pas d(?: |’)utilisation commerciale partage dans les mêmes",
    ),
    (
        "cc-by-nc-sa",
        "nocomercial",
        "(?:atribución|reconocimiento) nocomercial compartirigual",
    ),
    ("cc-by-nc", "cc", f"cc by nc{CC_VERSION}"),
    ("cc-by-nc", "commons", f"{CC} {NC}{CC_VERSION}"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "commerciale", r"attribution pas d(?: |’)utilisation commerciale"),
    ("cc-by-nc", "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ("cc-by-nd", "cc", f"cc by nd{CC_VERSION}"),
    ("cc-by-nd", "commons", f"{CC} {ND}{CC_VERSION}"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-nd", "modification", "attribution pas de modification"),
    ("cc-by-nd", "sinderivadas", "(?:atribución|reconocimiento) sinderivadas"),
    ("cc-by-sa", "cc", f"cc by sa{CC_VERSION}"),
    ("cc-by-sa", "commons", f"{CC} {SA}{CC_VERSION}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-sa", "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    (
        "cc-by",
        "commons",
        f"creative commons (?:attribution|namensnennung|atribución|reconocimiento){CC_VERSION}",
    ),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "commons", "creative commons zero"),
    ("fal", "art", f"free art {LICENSE_PATTERN}|licence art libre"),
    ("opl", "publication", f"open publication {LICENSE_PATTERN}"),
    ("ogl-game", "game", f"open game {LICENSE_PATTERN}"),
    ("odbl", "database", f"open database {LICENSE_PATTERN}"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE_PATTERN}"),
    ("odc-by", "odc", "odc by"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE_PATTERN}"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("ogl-canada", "government", f"open government {LICENSE_PATTERN} canada"),
    (
        "ogl-uk",
        "government",
        f"open government {LICENSE_PATTERN} {VERSION_PREFIX}[123] 0",
    ),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("sspl", "server", f"server side public {LICENSE_PATTERN}"),
    ("busl-1.1", "business", f"business source {LICENSE_PATTERN}"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE_PATTERN} {VERSION_PREFIX}2(?: 0)?"),
    ("fsl", "functional", f"functional source {LICENSE_PATTERN}"),
    ("commons-clause", "clause", "commons clause"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|strict|shield|perimeter|small business|free trial)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_PATTERN}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("openrail", "responsible", f"responsible ai {LICENSE_PATTERN}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        r"this (?:work|file|code|software|text|book|image) is in the public domain",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE_PATTERN} agreement"),
)

# Every occurrence of these four literal phrases is counted, even if a higher-priority signature covers it.
BASE_SIGNATURES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

FAMILY_SIGNATURES = (
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {LICENSE_PATTERN}|gpl)"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:general public {LICENSE_PATTERN}|gpl)"),
    ("gpl", "general", f"general public {LICENSE_PATTERN}"),
    ("gpl", "gnu", f"gnu (?:gpl|public {LICENSE_PATTERN})"),
    ("apache", "apache", f"apache (?:licence|software {LICENSE_PATTERN})"),
    ("mit", "mit", f"mit (?:licence|licen[cs]ed|style {LICENSE_PATTERN})"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE_PATTERN}d?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE_PATTERN}"),
    ("epl", "eclipse", f"eclipse public {LICENSE_PATTERN}"),
    ("ogl", "government", f"open government {LICENSE_PATTERN}"),
    (
        "cc",
        "commons",
        f"creative commons (?:{LICENSE_PATTERN}d?|lizenz)|(?:licence|licencia|licenza) creative commons",
    ),
)

HINT_SIGNATURES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("cc", "reserved", "some rights reserved"),
    ("non-commercial", "only", f"for {NC} (?:use|purposes) only"),
    ("non-commercial", "commercial", "not for commercial use"),
    (
        "research-only",
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
    ("personal-use", "personal", "for personal use only"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("odbl", "odbl", "odbl"),
    ("sspl", "sspl", "sspl"),
)

RULES = tuple(
    LicenseRule(*signature, kind, confidence)
    for kind, confidence, signatures in (
        ("denial", 0.0, NEGATION_SIGNATURES),
        ("tag", 1.0, TAG_SIGNATURES),
        ("passage", 0.95, PASSAGE_SIGNATURES),
        ("address", 0.9, URL_SIGNATURES),
        ("name", 0.8, NAME_SIGNATURES),
        ("base", 0.6, BASE_SIGNATURES),
        ("family", 0.5, FAMILY_SIGNATURES),
        ("hint", 0.3, HINT_SIGNATURES),
    )
    for signature in signatures
)
