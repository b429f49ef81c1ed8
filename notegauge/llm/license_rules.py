"""Licence detection rules that match licence names, URLs and distinctive phrases from their texts.

Each rule is (label, keyword, pattern). The pattern is matched on word boundaries against normalised
text (lower-cased, single-spaced, no punctuation), so "GPL-2.0" becomes "gpl 2 0". The keyword is a
prefilter: the pattern only runs on texts that contain it, or one of its "|"-separated alternatives,
as a whole word. Every match of the pattern must therefore contain a keyword.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Higher ``priority`` is stronger evidence; ``base`` matches are always kept."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    base: bool = False


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_LICENSED_UNDER = (
    "(?:licen[cs]ed|released|distributed|published|available) under(?: the terms of)?"
)
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_FSF = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = (
    f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later(?: version)?"
)
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:ative works|atives|s)"

# These three phrases are always reported, even when they occur inside a longer match.
_BASE_RULES = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Phrases unique to a licence's full text or its standard notice.
_LICENSE_TEXT_RULES = (
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "afl",
        "academic",
        f"this academic free {_LICENSE} the {_LICENSE} applies to any original work",
    ),
    (
        "agpl-3.0",
        "network",
        "cooperation with the community in the case of network server software",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "blueoak-1.0.0",
        "everyone",
        "gives everyone as much permission to work with this software",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-2-clause",
        "redistribution",
        "redistribution and use in source and binary forms .{0,500}?"
        "provided with the distribution this software is provided",
    ),
    (
        "bsd-3-clause",
        "redistribution",
        "redistribution and use in source and binary forms .{0,500}?"
        "provided with the distribution (?:3 )?neither the names? of",
    ),
    (
        "bsd-4-clause",
        "redistribution",
        "redistribution and use in source and binary forms .{0,500}?"
        "all advertising materials mentioning features",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "bsl-1.0",
        "executable",
        "machine executable object code generated by a source language processor",
    ),
    (
        "busl-1.1",
        "change",
        f"effective on the change date .{{0,250}}?terms of the change {_LICENSE}",
    ),
    ("cc0-1.0", "affirmer", "affirmer hereby overtly fully permanently irrevocably"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl", "include this cddl header(?: notice)? in each file"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "not provide the software to third parties as a hosted or managed service",
    ),
    ("epl", "eclipse", "the eclipse foundation is the initial agreement steward"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gpl-2.0",
        "freedom",
        "licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "practical",
        "most software and other practical works are designed to take away",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "hereby",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "lgpl-3.0",
        "incorporates",
        "incorporates the terms and conditions of version 3 of the gnu",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-0",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy .{0,400}?"
        "is furnished to do so the software is provided",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available"),
    (
        "postgresql",
        "written",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    ("psf-2.0", "psf", "psf hereby grants licensee a nonexclusive"),
    ("public-domain", "blessing", "in place of a legal notice here is a blessing"),
    ("sleepycat", "db", "how to obtain complete source code for the db software"),
    ("sspl-1.0", "service", "you must make the service source code available"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("upl-1.0", "lrgrwrks", "listed in the lrgrwrks txt file"),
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
)

# URLs where the licences are published.
_URL_RULES = (
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cecill", "cecill", "cecill info"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lppl", "latex", "latex project org lppl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil|openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Licence names that identify a specific version or variant.
_FULL_NAME_RULES = (
    ("0bsd", "0bsd|zero", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "afl-2.1",
        "academic|afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic|afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    ("agpl-3.0", "affero", f"{_AGPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl|agplv3", f"agpl {_VERSION_PREFIX}3(?: 0)?|agplv3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "agpl|agplv3",
        f"(?:agpl {_VERSION_PREFIX}3(?: 0)?|agplv3){_OR_LATER}",
    ),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"(?:spdx license identifier|{_LICENSE}) apache 2 0"),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"{_LICENSED_UNDER} (?:the )?apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apsl-2.0",
        "apple|apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION_PREFIX}2 0",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "simplified|freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    (
        "bsl-1.0",
        "boost|bsl",
        f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?|bsl 1 0",
    ),
    (
        "busl-1.1",
        "business|busl",
        f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?|busl 1 1",
    ),
    ("cc-by", "attribution", _CC),
    (
        "cc-by",
        "cc",
        f"cc by (?:[1-4] [05]|{_LICENSE})|{_LICENSED_UNDER} cc by(?! n[cd]| sa)",
    ),
    ("cc-by-nc", "attribution|cc", f"{_CC} {_NC}|cc by nc"),
    ("cc-by-nc-nd", "attribution|cc", f"{_CC} {_NC} {_ND}|cc by nc nd"),
    ("cc-by-nc-sa", "attribution|cc", f"{_CC} {_NC} share ?alike|cc by nc sa"),
    ("cc-by-nd", "attribution|cc", f"{_CC} {_ND}|cc by nd"),
    ("cc-by-sa", "attribution|cc", f"{_CC} share ?alike|cc by sa"),
    (
        "cc0-1.0",
        "cc0|commons",
        "(?:creative commons )?cc0(?: 1 0)?|creative commons zero",
    ),
    (
        "cddl-1.0",
        "common|cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "common|cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cpal-1.0", "attribution|cpal", f"common public attribution {_LICENSE}|cpal 1 0"),
    (
        "cpl-1.0",
        "common|cpl",
        f"common public {_LICENSE}(?: {_VERSION_PREFIX}1 0)?|cpl 1 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz|dl",
        "datenlizenz deutschland namensnennung|dl de by 2 0",
    ),
    ("dl-de-zero-2.0", "datenlizenz|dl", "datenlizenz deutschland zero|dl de zero 2 0"),
    (
        "ecl-2.0",
        "educational|ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    (
        "elastic-2.0",
        "elastic|elv2",
        f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    (
        "epl-1.0",
        "eclipse|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "etalab-2.0",
        "ouverte|etalab",
        f"(?:licence ouverte|etalab) {_VERSION_PREFIX}2 0",
    ),
    (
        "eupl-1.1",
        "european|eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european|eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("gfdl-1.1", "documentation|gfdl", f"(?:{_GFDL}|gfdl) {_VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "documentation|gfdl", f"(?:{_GFDL}|gfdl) {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation|gfdl", f"(?:{_GFDL}|gfdl) {_VERSION_PREFIX}1 3"),
    ("gpl-1.0", "general|gpl", f"(?:{_GPL}{_FSF}|gpl) {_VERSION_PREFIX}1(?: 0)?"),
    (
        "gpl-2.0",
        "general",
        f"{_GPL}{_FSF} {_VERSION_PREFIX}2(?: 0)?|version 2 of the {_GPL}",
    ),
    ("gpl-2.0", "gpl|gplv2|gpl2", f"gpl {_VERSION_PREFIX}2(?: 0)?|gplv?2"),
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GPL}{_FSF} {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl|gplv2|gpl2",
        f"(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv?2){_OR_LATER}",
    ),
    (
        "gpl-3.0",
        "general",
        f"{_GPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?|version 3 of the {_GPL}",
    ),
    ("gpl-3.0", "gpl|gplv3|gpl3", f"gpl {_VERSION_PREFIX}3(?: 0)?|gplv?3"),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl|gplv3|gpl3",
        f"(?:gpl {_VERSION_PREFIX}3(?: 0)?|gplv?3){_OR_LATER}",
    ),
    ("lgpl-2.0", "general|lgpl", f"(?:{_LGPL}{_FSF}|lgpl) {_VERSION_PREFIX}2(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "general|lgpl",
        f"(?:{_LGPL}{_FSF}|lgpl) {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}",
    ),
    ("lgpl-2.1", "general", f"{_LGPL}{_FSF} {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl|lgplv2", f"lgpl {_VERSION_PREFIX}2 1|lgplv2 1"),
    ("lgpl-2.1-or-later", "general", f"{_LGPL}{_FSF} {_VERSION_PREFIX}2 1{_OR_LATER}"),
    (
        "lgpl-2.1-or-later",
        "lgpl|lgplv2",
        f"(?:lgpl {_VERSION_PREFIX}2 1|lgplv2 1){_OR_LATER}",
    ),
    ("lgpl-3.0", "general", f"{_LGPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl|lgplv3", f"lgpl {_VERSION_PREFIX}3(?: 0)?|lgplv3"),
    (
        "lgpl-3.0-or-later",
        "general",
        f"{_LGPL}{_FSF} {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl|lgplv3",
        f"(?:lgpl {_VERSION_PREFIX}3(?: 0)?|lgplv3){_OR_LATER}",
    ),
    (
        "lppl-1.3",
        "latex|lppl",
        f"(?:latex project public {_LICENSE}|lppl)(?: either)? {_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "mit-0",
        "mit",
        f"mit no attribution|(?:spdx license identifier|{_LICENSE}) mit 0",
    ),
    (
        "mpl-1.0",
        "mozilla|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}(?: ms pl)?"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}(?: ms rl)?"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("odbl-1.0", "database|odbl", f"open database {_LICENSE}|odbl(?: 1 0)?"),
    ("odc-by-1.0", "commons|odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "ofl-1.1",
        "font|ofl",
        f"(?:(?:sil )?open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1",
    ),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk-2.0", "government", f"open government {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("ogl-uk-3.0", "government", f"open government {_LICENSE} {_VERSION_PREFIX}3 0"),
    (
        "osl-2.1",
        "software|osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software|osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "pddl-1.0",
        "dedication|pddl",
        f"public domain dedication (?:and )?{_LICENSE}|pddl 1 0",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    (
        "psf-2.0",
        "python|psf",
        f"(?:python software foundation|psf) {_LICENSE}(?: {_VERSION_PREFIX}2)?",
    ),
    ("qpl-1.0", "q|qpl", f"q public {_LICENSE}|qpl 1 0"),
    (
        "rpl-1.5",
        "reciprocal|rpl",
        f"(?:reciprocal public {_LICENSE}|rpl) {_VERSION_PREFIX}1 5",
    ),
    ("sspl-1.0", "server|sspl", f"server side public {_LICENSE}|sspl(?: 1 0)?"),
    ("upl-1.0", "universal|upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("zpl-2.1", "zope|zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
)

# Unversioned names of licences and licence families.
_NAME_RULES = (
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero|agpl", f"{_AGPL}|affero gpl|agpl"),
    (
        "apache",
        "apache",
        "apache (?:software license|(?:software )?licence)|licen(?:ce|cia) apache",
    ),
    ("apache", "lizenz", "apache lizenz"),
    ("artistic", "artistic", f"(?:perl|{_LICENSED_UNDER} the) artistic {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("beerware", "beer|beerware", f"beer ?ware {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    (
        "cddl",
        "common|cddl",
        f"common development and distribution {_LICENSE}|cddl {_LICENSE}",
    ),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("cpol", "code", f"code project open {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "european|eupl", f"european union public {_LICENSE}|eupl"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("gfdl", "documentation|gfdl", f"{_GFDL}|gfdl"),
    (
        "gpl",
        "general|gpl",
        f"general public licence|gnu gpl|gpl {_LICENSE}d?|{_LICENSED_UNDER} (?:the )?gpl",
    ),
    ("gpl", "gnu", f"gnu public {_LICENSE}|licence publique générale gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|spdx license identifier isc"),
    ("lgpl", "general|lgpl|gpl", f"{_LGPL}|lesser gpl|lgpl"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("lucent", "lucent", f"lucent public {_LICENSE}"),
    ("miros", "miros", f"miros {_LICENSE}"),
    (
        "mit",
        "mit|expat",
        f"mit (?:licence|licen[cs]ed|style {_LICENSE})|expat {_LICENSE}",
    ),
    ("mit", "mit", f"spdx license identifier mit|{_LICENSED_UNDER} mit"),
    ("mit", "lizenz|licencia|licence", "(?:der|die) mit lizenz|licen(?:cia|ce) mit"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    (
        "openrail",
        "openrail|rail|responsible",
        f"open ?rail m|responsible ai {_LICENSE}",
    ),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}|under the same terms as ruby"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "(?:the|spdx license identifier) unlicense"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|spdx license identifier zlib"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# Rights statements that do not name a specific licence.
_HINT_RULES = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "creative-commons",
        "commons",
        f"creative commons {_LICENSE}|licen(?:ce|cia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "no-ai-training",
        "train|training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "(?:including those|reserved) for text and data mining",
    ),
    (
        "no-redistribution",
        "redistribute|redistributed",
        "do not redistribute|not be redistributed",
    ),
    ("no-redistribution", "redistribution|resale", "not for (?:redistribution|resale)"),
    ("non-commercial", "commercial|noncommercial", f"for {_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|software|code|text) is in the public domain",
    ),
    (
        "research-only",
        "research|academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
)

RULES = tuple(
    Rule(
        label, tuple(keywords.split("|")), pattern, priority, base=group is _BASE_RULES
    )
    for priority, group in (
        (95, _LICENSE_TEXT_RULES),
        (90, _URL_RULES),
        (80, _FULL_NAME_RULES),
        (60, _NAME_RULES),
        (60, _BASE_RULES),
        (30, _HINT_RULES),
    )
    for label, keywords, pattern in group
)
