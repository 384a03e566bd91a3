"""License detection patterns, written for normalized text: lowercase words separated by single spaces.

Normalization removes punctuation, so "GPL-2.0+" becomes "gpl 2 0". Patterns match whole words only. When detections
have the same span and priority, the earlier rule takes precedence.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Strength of a detection, from a generic hint to a machine-readable declaration or an explicit negation."""

    HINT = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    DECLARATION = 5
    DENIAL = 6


@dataclass(frozen=True)
class Rule:
    """A detection rule. Rules without a ``label`` only suppress matches; ``pinned`` rules are never suppressed."""

    label: str | None
    pattern: str
    priority: Priority
    pinned: bool = False


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_BY_FSF = "as published by the free software foundation (?:either )?version"
_CC = "creative commons attribution"
_NC = "(?:non ?commercial)"
_SA = "(?:share ?alike)"
_ND = "(?:no ?deriv(?:s|atives|ative works))"


def _word_gap_pattern(max_words: int) -> str:
    """Build a regex that matches up to ``max_words`` words, each followed by a space."""
    return f"(?:[^ ]++ ){{0,{max_words}}}?"


# These three notices are always reported, regardless of context.
_PINNED = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Phrases that mention a license without implying that it applies.
_SHORT_NAMES = "(?:mit|bsd|apache|mpl|(?:gnu )?[al]?gpl(?:v[0-9])?)"
_NEGATIONS = [
    (
        None,
        f"not (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?{_SHORT_NAMES}(?: {_LICENSE})?",
    ),
    (
        None,
        f"no longer (?:licen[cs]ed |available )?under (?:the )?{_SHORT_NAMES}(?: {_LICENSE})?",
    ),
    (None, f"compatible with (?:the )?{_SHORT_NAMES}(?: {_LICENSE})?"),
    (None, f"incompatible with (?:the )?{_SHORT_NAMES}(?: {_LICENSE})?"),
    (None, f"{_SHORT_NAMES} compatible"),
    (None, "not in the public domain"),
    (None, "public domain names?"),
]

# License URLs.
_URLS = [
    ("apache-2", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org licenses license 1 1"),
    ("mit", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit license org"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org licenses? isc"),
    ("gpl-2", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse org legal epl v10"),
    ("epl-2", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "wtfpl net"),
    ("ofl", "scripts sil org ofl"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
    ("lppl", "latex project org lppl"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
]

# SPDX tags.
_SPDX_PREFIX = "spdx license identifier"
_SPDX_TAGS = [
    ("mit-0", f"{_SPDX_PREFIX} mit 0"),
    ("mit", f"{_SPDX_PREFIX} mit"),
    ("apache-2-llvm", f"{_SPDX_PREFIX} apache 2 0 with llvm exception"),
    ("apache-2", f"{_SPDX_PREFIX} apache 2 0"),
    ("0bsd", f"{_SPDX_PREFIX} 0bsd"),
    ("bsd-2-clause", f"{_SPDX_PREFIX} bsd 2 clause"),
    ("bsd-3-clause", f"{_SPDX_PREFIX} bsd 3 clause"),
    ("bsd-4-clause", f"{_SPDX_PREFIX} bsd 4 clause"),
    ("isc", f"{_SPDX_PREFIX} isc"),
    ("zlib", f"{_SPDX_PREFIX} zlib"),
    ("x11", f"{_SPDX_PREFIX} x11"),
    ("unlicense", f"{_SPDX_PREFIX} unlicense"),
    ("gpl-2", f"{_SPDX_PREFIX} gpl 2 0"),
    ("gpl-3", f"{_SPDX_PREFIX} gpl 3 0"),
    ("lgpl-2.1", f"{_SPDX_PREFIX} lgpl 2 1"),
    ("lgpl-3", f"{_SPDX_PREFIX} lgpl 3 0"),
    ("agpl-3", f"{_SPDX_PREFIX} agpl 3 0"),
    ("mpl-2", f"{_SPDX_PREFIX} mpl 2 0"),
    ("epl-2", f"{_SPDX_PREFIX} epl 2 0"),
    ("bsl-1", f"{_SPDX_PREFIX} bsl 1 0"),
    ("cc0", f"{_SPDX_PREFIX} cc0 1 0"),
    ("custom", f"{_SPDX_PREFIX} licenseref"),
]

# Excerpts from license texts and their standard notices.
_BSD_GRANT = "redistribution and use in source and binary forms"
_BSD_ENDORSEMENT = "be used to endorse or promote products derived from this software"
_ISC_GRANT = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"
_LICENSE_TEXTS = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial portions of the software",
    ),
    ("x11", "the name of the x consortium shall not be used in advertising"),
    ("ncsa", "to deal with the software without restriction"),
    (
        "bsl-1",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("ofl", "to any person obtaining a copy of the font software"),
    ("ofl", "with reserved font names?"),
    ("unicode", "to any person obtaining a copy of (?:the unicode )?data files"),
    (
        "bsd-4-clause",
        f"{_BSD_GRANT} {_word_gap_pattern(90)}all advertising materials {_word_gap_pattern(70)}{_BSD_ENDORSEMENT}",
    ),
    ("bsd-3-clause", f"{_BSD_GRANT} {_word_gap_pattern(130)}{_BSD_ENDORSEMENT}"),
    (
        "bsd-2-clause",
        f"{_BSD_GRANT} {_word_gap_pattern(50)}redistributions in binary form must reproduce",
    ),
    ("bsd", _BSD_GRANT),
    ("bsd", "use of this source code is governed by a bsd style license"),
    ("isc", f"{_ISC_GRANT} is hereby granted provided that"),
    ("0bsd", f"{_ISC_GRANT} is hereby granted the software is provided"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    (
        "apache-2",
        "licensed to the apache software foundation asf under one or more contributor license agreements",
    ),
    ("apache-2", "terms and conditions for use reproduction and distribution"),
    ("apache-1.1", "products derived from this software may not be called apache"),
    ("agpl-3", f"{_AGPL} {_BY_FSF} 3"),
    ("agpl-3", "remote network interaction use with the gnu general public license"),
    ("lgpl-2.1", f"{_LGPL} {_BY_FSF} 2 1"),
    ("lgpl-2", f"{_LGPL} {_BY_FSF} 2"),
    ("lgpl-3", f"{_LGPL} {_BY_FSF} 3"),
    ("gpl-1", f"{_GPL} {_BY_FSF} 1"),
    ("gpl-2", f"{_GPL} {_BY_FSF} 2"),
    ("gpl-3", f"{_GPL} {_BY_FSF} 3"),
    (
        "gpl-3",
        f"{_GPL} is a free copyleft license for software and other kinds of works",
    ),
    (
        "classpath-exception",
        "give you permission to link this library with independent modules",
    ),
    (
        "gcc-exception",
        "additional permissions described in the gcc runtime library exception",
    ),
    ("gfdl", "with no invariant sections no front cover texts"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("fsful", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    ("mpl-2", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl header start"),
    (
        "ms-pl",
        "this license governs use of the accompanying software if you use the software you accept this license",
    ),
    ("artistic", "under the same terms as perl itself"),
    (
        "artistic-1",
        "maintains some semblance of artistic control over the development of the package",
    ),
    ("psf", "this license agreement is between the python software foundation"),
    ("php", "this product includes php software"),
    ("openssl", "developed by the openssl project for use in the openssl toolkit"),
    ("ijg", "based in part on the work of the independent jpeg group"),
    (
        "sleepycat",
        "accompanied by information on how to obtain complete source code for the db software",
    ),
    ("json", "the software shall be used for good not evil"),
    ("beerware", "you can buy me a beer in return"),
    (
        "blessing",
        "the author disclaims copyright to this source code in place of a legal notice",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "(?:has|have) waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        f"dedicated all copyright and related and neighbou?ring rights {_word_gap_pattern(6)}to the public domain",
    ),
    (
        "cc-by",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        "permits (?:unrestricted )?(?:non ?commercial) (?:re ?)?use distribution and reproduction",
    ),
    (
        "ogl",
        f"contains public sector information licensed under the open government {_LICENSE}",
    ),
    ("lppl", "this work has the lppl maintenance status"),
    ("busl", "effective on the change date or the fourth anniversary"),
    (
        "elastic",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "the license does not grant to you the right to sell the software",
    ),
    ("us-government", "not subject to copyright protection in the united states"),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    (
        "proprietary",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "no part of this (?:publication|book|document|work|website) may be reproduced",
    ),
    ("proprietary", "may not be published broadcast rewritten or redistributed"),
    (
        "no-training",
        "not be used (?:for|to) train(?:ing)? (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
    ("no-training", "including those for text and data mining"),
]

# License names that specify a version or variant.
_VERSIONS = [
    ("mit-0", "mit no attribution"),
    ("apache-2", f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2", "under (?:the )?apache 2 0"),
    ("apache-1.1", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("0bsd", f"zero clause bsd(?: {_LICENSE})?"),
    ("0bsd", "bsd zero clause"),
    ("bsd-2-clause", "bsd (?:2|two) clause"),
    ("bsd-2-clause", f"(?:2 clause|two clause|simplified) bsd(?: {_LICENSE})?"),
    ("bsd-3-clause", "bsd (?:3|three) clause"),
    ("bsd-3-clause", f"(?:3|three) clause bsd(?: {_LICENSE})?"),
    ("bsd-3-clause", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd (?:4|four) clause"),
    ("bsd-4-clause", f"(?:4 clause|original) bsd {_LICENSE}"),
    ("agpl-3", f"{_AGPL} (?:agpl )?{_VERSION_PREFIX}3"),
    ("agpl-3", f"(?:gnu )?agpl {_VERSION_PREFIX}3"),
    ("agpl-3", "agplv3"),
    ("agpl-1", f"{_AGPL} {_VERSION_PREFIX}1"),
    ("lgpl-2.1", f"{_LGPL} (?:lgpl )?{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2 1"),
    ("lgpl-2", f"{_LGPL} (?:lgpl )?{_VERSION_PREFIX}2"),
    ("lgpl-2", f"(?:gnu )?lgpl {_VERSION_PREFIX}2"),
    ("lgpl-2", "lgplv2"),
    ("lgpl-3", f"{_LGPL} (?:lgpl )?{_VERSION_PREFIX}3"),
    ("lgpl-3", f"(?:gnu )?lgpl {_VERSION_PREFIX}3"),
    ("lgpl-3", "lgplv3"),
    ("gpl-1", f"{_GPL} {_VERSION_PREFIX}1"),
    ("gpl-2", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2"),
    ("gpl-2", f"(?:under the )?(?:gnu )?gpl {_VERSION_PREFIX}2"),
    ("gpl-2", "gplv2"),
    ("gpl-3", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3"),
    ("gpl-3", f"(?:under the )?(?:gnu )?gpl {_VERSION_PREFIX}3"),
    ("gpl-3", "gplv3"),
    ("gfdl-1.1", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("gfdl-1.2", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("mpl-1.1", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2"),
    ("mpl-2", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1"),
    ("epl-2", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2"),
    (
        "cddl-1",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    ("eupl-1.1", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.2", f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 2"),
    ("artistic-1", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("afl-3", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3"),
    ("osl-3", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3"),
    ("ecl-2", f"educational community {_LICENSE} {_VERSION_PREFIX}2"),
    ("bsl-1", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
    ("cdla-permissive", f"community data {_LICENSE} agreement permissive"),
    ("cdla-sharing", f"community data {_LICENSE} agreement sharing"),
    ("polyform-noncommercial", f"polyform {_NC}"),
    (
        "cc0",
        "(?:creative commons )?cc0 (?:1 0|licen[cs]e|public domain(?: dedication)?)",
    ),
    ("cc0", "creative commons zero"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc", f"{_CC} {_NC}"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nd", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", f"{_CC} {_SA}"),
    ("cc-by", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by", _CC),
    ("cc-by-nc", "creative commons namensnennung nicht kommerziell"),
    ("cc-by-nd", "creative commons namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "creative commons namensnennung"),
    ("cc-by-nc", f"{_CC} pas (?:d |d’)utilisation commerciale"),
    ("cc-by-nd", f"{_CC} pas de modification"),
    ("cc-by-sa", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nc", "creative commons (?:atribución|reconocimiento) (?:no ?comercial)"),
    (
        "cc-by-nd",
        "creative commons (?:atribución|reconocimiento) (?:sin ?derivadas|sin ?obra ?derivada)",
    ),
    ("cc-by-sa", "creative commons (?:atribución|reconocimiento) (?:compartir ?igual)"),
    ("cc-by", "creative commons (?:atribución|reconocimiento)"),
]

# License names without a version.
_NAMES = [
    ("mit", f"mit (?:style |x11 )?{_LICENSE}d?"),
    ("mit", f"expat {_LICENSE}"),
    ("mit", f"{_LICENSE}d under (?:the )?mit"),
    ("x11", f"x11 {_LICENSE}"),
    ("isc", f"isc {_LICENSE}"),
    ("apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", f"eclipse distribution {_LICENSE}"),
    ("agpl", _AGPL),
    ("agpl", "gnu agpl"),
    ("lgpl", _LGPL),
    ("lgpl", "gnu lgpl"),
    ("gpl", _GPL),
    ("gpl", "gnu gpl"),
    ("gpl", "under the gpl"),
    ("gpl", "licence publique générale gnu"),
    ("gpl", "licencia pública general (?:de )?gnu"),
    ("gfdl", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gnu lizenz für freie dokumentation"),
    ("mpl", f"mozilla public {_LICENSE}"),
    ("npl", f"netscape public {_LICENSE}"),
    ("epl", f"eclipse public {_LICENSE}"),
    ("cpl", f"common public {_LICENSE}"),
    ("cpal", f"common public attribution {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE}"),
    ("eupl", f"european union public {_LICENSE}"),
    ("cecill", "cecill"),
    ("artistic", f"perl artistic {_LICENSE}"),
    ("afl", f"academic free {_LICENSE}"),
    ("osl", f"open software {_LICENSE}"),
    ("upl", f"universal permissive {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", f"apple public source {_LICENSE}"),
    ("ipl", f"ibm public {_LICENSE}"),
    ("spl", f"sun public {_LICENSE}"),
    ("qpl", f"q public {_LICENSE}"),
    ("lpl", f"lucent public {_LICENSE}"),
    ("rpl", f"reciprocal public {_LICENSE}"),
    ("erlpl", f"erlang public {_LICENSE}"),
    ("zpl", f"zope public {_LICENSE}"),
    ("oldap", f"openldap public {_LICENSE}"),
    ("lppl", f"latex project public {_LICENSE}"),
    ("nasa", "nasa open source agreement"),
    ("ncsa", f"ncsa open source {_LICENSE}"),
    ("psf", f"python software foundation {_LICENSE}"),
    ("php", f"php {_LICENSE}"),
    ("ruby", f"ruby {_LICENSE}"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("ftl", f"freetype (?:project )?{_LICENSE}"),
    ("vim", f"vim {_LICENSE}"),
    ("w3c", f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("sleepycat", f"sleepycat {_LICENSE}"),
    ("cpol", f"code project open {_LICENSE}"),
    ("blueoak", f"blue oak model {_LICENSE}"),
    ("mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("ofl", f"open font {_LICENSE}"),
    ("unlicense", "the unlicense"),
    ("wtfpl", "wtfpl"),
    ("beerware", f"beer ware {_LICENSE}"),
    ("hippocratic", f"hippocratic {_LICENSE}"),
    ("sspl", f"server side public {_LICENSE}"),
    ("busl", f"business source {_LICENSE}"),
    ("fsl", f"functional source {_LICENSE}"),
    ("elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "commons clause"),
    ("openrail", "openrail"),
    ("openrail", f"responsible ai {_LICENSE}"),
    ("odbl", f"open database {_LICENSE}"),
    ("odbl", "odbl"),
    ("odc-by", f"open data commons attribution {_LICENSE}"),
    ("pddl", f"public domain dedication and {_LICENSE}"),
    ("ogl", f"open government {_LICENSE}"),
    ("etalab", "licence ouverte"),
    ("dl-de", "datenlizenz deutschland"),
    ("opl", f"open publication {_LICENSE}"),
    ("open-game", f"open game {_LICENSE}"),
    ("lal", f"free art {_LICENSE}"),
    ("lal", "licence art libre"),
    ("public-domain", "public domain mark"),
    ("proprietary", f"end user {_LICENSE} agreement"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits r(?:é|e)serv(?:é|e)s"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "alle rechten voorbehouden"),
]

# Generic rights statements that do not name a license.
_HINTS = [
    ("creative-commons", "creative commons"),
    ("creative-commons", "some rights reserved"),
    ("public-domain", "public domain"),
    ("non-commercial", f"for (?:personal (?:and |or )?)?{_NC} (?:use|purposes) only"),
    ("research-only", "for (?:academic )?research (?:use|purposes) only"),
    ("by-permission", "(?:reprinted|reproduced|used) (?:with|by) permission"),
    ("copyright", "copyright (?:c |© ?)?(?:19|20)[0-9][0-9]"),
]

RULES = (
    *(
        Rule(label, pattern, Priority.VERSION, pinned=True)
        for label, pattern in _PINNED
    ),
    *(
        Rule(label, pattern, priority)
        for priority, signatures in (
            (Priority.DENIAL, _NEGATIONS),
            (Priority.DECLARATION, _SPDX_TAGS + _URLS),
            (Priority.WORDING, _LICENSE_TEXTS),
            (Priority.VERSION, _VERSIONS),
            (Priority.NAME, _NAMES),
            (Priority.HINT, _HINTS),
        )
        for label, pattern in signatures
    ),
)
