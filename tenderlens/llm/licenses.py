"""Licence notices in documents, found by ordered signature rules.

Texts are reduced to lower-case words with single spaces.  A text that holds a rule's keyword is
searched with the rule's pattern; others cost one look for a few common letters.  Rules come in
three strengths: a statement that something is under a licence, a licence tag, and a mere mention.
Where detections overlap, one that lies within another of the same or greater strength is dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.tables import settle

# Phrases that count wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence names as they read without punctuation: label, keyword that must occur, pattern.
NAMES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: version| v)?(?: 3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"agpl ?(?:v ?)?3(?: 0)?(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e(?: version| v)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e(?: version| v)? 2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e(?: version| v)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: version| v)? 2(?: 0)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    ("0bsd", "0bsd", r"0bsd(?: licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:bsd zero clause|zero clause bsd)(?: licen[sc]e)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?: 1 1)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution 4 0(?: international)?(?: licen[sc]e)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nc-3.0", "cc by nc", r"cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc 4 0"),
    ("cc-by-nc-4.0", "creative commons", r"creative commons attribution non ?commercial 4 0(?: international)?"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", r"cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc by nd", r"cc by nd 4 0"),
    ("cc-by-sa-3.0", "cc by sa", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa 4 0"),
    ("cc-by-sa-4.0", "creative commons", r"creative commons attribution share ?alike 4 0(?: international)?"),
    ("cddl-1.0", "cddl", r"cddl 1 0"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e(?: cddl)?(?: version| v)? ?1 0"),
    ("cecill-2.1", "cecill", r"cecill 2 1"),
    ("ecl-2.0", "educational", r"educational community licen[sc]e(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e(?: version| v)? ?1 2"),
    ("eupl-1.2", "eupl", r"eupl ?(?:v ?)?1 2"),
    ("gfdl-1.3", "free documentation", r"gnu free documentation licen[sc]e(?: version| v)? ?1 3"),
    ("gpl-1.0", "gnu general", r"gnu general public licen[sc]e(?: gpl)?(?: version| v)? ?1(?: 0)?"),
    ("gpl-2.0", "gnu general", r"gnu general public licen[sc]e(?: gpl)?(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "gnu general", r"gnu general public licen[sc]e(?: gpl)?(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?2(?: 1)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl ?(?:v ?)?2(?: 1)?(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"lgpl ?(?:v ?)?3(?: 0)?(?: only| or later)?"),
    ("lppl-1.3c", "latex project", r"latex project public licen[sc]e(?: version)?(?: 1 3c?)?"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-2.0", "mpl", r"mpl ?2(?: 0)?"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e"),
    ("odbl-1.0", "open database", r"open database licen[sc]e(?: odbl)?(?: version| v)?(?: 1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?: version| v)?(?: 3 0)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: version)?(?: 3 01)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python software", r"python software foundation licen[sc]e(?: version)?(?: 2)?"),
    ("public-domain", "public domain", r"(?:dedicated to|placed in|in) the public domain"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e(?: version| v)?(?: 1)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicen[sc]e"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)? licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: version)?(?: 2 1)?"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by", "creative commons", r"creative commons attribution(?: licen[sc]e)?"),
    ("cc-by-1.0", "cc by", r"cc by 1 0"),
    ("cc-by-1.0", "creative commons", r"creative commons attribution(?: licen[sc]e)?(?: version| v)? 1 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-2.0", "creative commons", r"creative commons attribution(?: licen[sc]e)?(?: version| v)? 2 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-2.5", "cc by", r"cc by 2 5"),
    ("cc-by-2.5", "creative commons", r"creative commons attribution(?: licen[sc]e)?(?: version| v)? 2 5(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution(?: licen[sc]e)?(?: version| v)? 3 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: licen[sc]e)?"),
    ("cc-by-sa-1.0", "cc by sa", r"cc by sa 1 0"),
    ("cc-by-sa-1.0", "creative commons", r"creative commons attribution share ?alike(?: licen[sc]e)?(?: version| v)? 1 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-sa-2.0", "cc by sa", r"cc by sa 2 0"),
    ("cc-by-sa-2.0", "creative commons", r"creative commons attribution share ?alike(?: licen[sc]e)?(?: version| v)? 2 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-sa-2.5", "cc by sa", r"cc by sa 2 5"),
    ("cc-by-sa-2.5", "creative commons", r"creative commons attribution share ?alike(?: licen[sc]e)?(?: version| v)? 2 5(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-sa-3.0", "creative commons", r"creative commons attribution share ?alike(?: licen[sc]e)?(?: version| v)? 3 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: licen[sc]e)?"),
    ("cc-by-nc-1.0", "cc by nc", r"cc by nc 1 0"),
    ("cc-by-nc-1.0", "creative commons", r"creative commons attribution non ?commercial(?: licen[sc]e)?(?: version| v)? 1 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-2.0", "cc by nc", r"cc by nc 2 0"),
    ("cc-by-nc-2.0", "creative commons", r"creative commons attribution non ?commercial(?: licen[sc]e)?(?: version| v)? 2 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-2.5", "cc by nc", r"cc by nc 2 5"),
    ("cc-by-nc-2.5", "creative commons", r"creative commons attribution non ?commercial(?: licen[sc]e)?(?: version| v)? 2 5(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-3.0", "creative commons", r"creative commons attribution non ?commercial(?: licen[sc]e)?(?: version| v)? 3 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?"),
    ("cc-by-nd-1.0", "cc by nd", r"cc by nd 1 0"),
    ("cc-by-nd-1.0", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 1 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nd-2.0", "cc by nd", r"cc by nd 2 0"),
    ("cc-by-nd-2.0", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 2 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nd-2.5", "cc by nd", r"cc by nd 2 5"),
    ("cc-by-nd-2.5", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 2 5(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nd-3.0", "cc by nd", r"cc by nd 3 0"),
    ("cc-by-nd-3.0", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 3 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nd-4.0", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 4 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?"),
    ("cc-by-nc-sa-1.0", "cc by nc sa", r"cc by nc sa 1 0"),
    ("cc-by-nc-sa-1.0", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?(?: version| v)? 1 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa-2.0", "cc by nc sa", r"cc by nc sa 2 0"),
    ("cc-by-nc-sa-2.0", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?(?: version| v)? 2 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa-2.5", "cc by nc sa", r"cc by nc sa 2 5"),
    ("cc-by-nc-sa-2.5", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?(?: version| v)? 2 5(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa-3.0", "cc by nc sa", r"cc by nc sa 3 0"),
    ("cc-by-nc-sa-3.0", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?(?: version| v)? 3 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa-4.0", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?(?: version| v)? 4 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd-1.0", "cc by nc nd", r"cc by nc nd 1 0"),
    ("cc-by-nc-nd-1.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 1 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd-2.0", "cc by nc nd", r"cc by nc nd 2 0"),
    ("cc-by-nc-nd-2.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 2 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd-2.5", "cc by nc nd", r"cc by nc nd 2 5"),
    ("cc-by-nc-nd-2.5", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 2 5(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd-3.0", "cc by nc nd", r"cc by nc nd 3 0"),
    ("cc-by-nc-nd-3.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 3 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd-4.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: licen[sc]e)?(?: version| v)? 4 0(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("gpl-1.0", "gnu general", r"gnu general public licen[sc]e(?: as)? published by the free software foundation(?: either)? version 1(?: 0)?"),
    ("gpl-2.0", "gnu general", r"gnu general public licen[sc]e(?: as)? published by the free software foundation(?: either)? version 2(?: 0)?"),
    ("gpl-3.0", "gnu general", r"gnu general public licen[sc]e(?: as)? published by the free software foundation(?: either)? version 3(?: 0)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: as)? published by the free software foundation(?: either)? version 2 1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: as)? published by the free software foundation(?: either)? version 3(?: 0)?"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e(?: as)? published by the free software foundation(?: either)? version 2(?: 0)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: as)? published by the free software foundation(?: either)? version 3(?: 0)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[sc]e"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?1(?: 0)?(?: only| or later)?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl", "mpl", r"mpl"),
    ("mpl-1.0", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 0"),
    ("mpl-1.1", "mpl", r"mpl ?(?:v ?)?1 1"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("apache-1.0", "apache", r"apache(?: software)? licen[sc]e(?: version| v)? 1 0"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("epl-1.0", "epl", r"epl ?(?:v ?)?1 0"),
    ("epl-2.0", "epl", r"epl ?(?:v ?)?2 0"),
    ("eupl", "eupl", r"eupl"),
    ("eupl", "european union", r"european union public licen[sc]e"),
    ("eupl-1.0", "european union", r"european union public licen[sc]e(?: version| v)? ?1 0"),
    ("eupl-1.1", "european union", r"european union public licen[sc]e(?: version| v)? ?1 1"),
    ("eupl-1.1", "eupl", r"eupl ?(?:v ?)?1 1"),
    ("gfdl", "free documentation", r"gnu free documentation licen[sc]e"),
    ("gfdl", "gfdl", r"gfdl"),
    ("gfdl-1.1", "free documentation", r"gnu free documentation licen[sc]e(?: version| v)? ?1 1"),
    ("gfdl-1.2", "free documentation", r"gnu free documentation licen[sc]e(?: version| v)? ?1 2"),
    ("cddl", "cddl", r"cddl"),
    ("cddl", "common development", r"common development and distribution licen[sc]e"),
    ("cddl-1.1", "cddl", r"cddl 1 1"),
    ("cecill", "cecill", r"cecill"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    ("cpl-1.0", "common public", r"common public licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("ipl-1.0", "ibm public", r"ibm public licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("afl-3.0", "academic free", r"academic free licen[sc]e(?: version| v)? 3 0"),
    ("afl", "academic free", r"academic free licen[sc]e"),
    ("apsl-2.0", "apple public", r"apple public source licen[sc]e(?: version| v)? 2 0"),
    ("apsl", "apple public", r"apple public source licen[sc]e"),
    ("qpl-1.0", "q public", r"q public licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("mulanpsl-2.0", "mulan", r"mulan permissive software licen[sc]e(?: version| v)? ?2"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model licen[sc]e(?: version)?(?: 1 0 0)?"),
    ("beerware", "beer ware", r"beer ware licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("cc0-1.0", "creative commons", r"creative commons (?:zero|cc0)(?: v)?(?: ?1 0)?(?: universal)?"),
]

# Identifiers that are too short or too common to count anywhere but in an SPDX tag, as they read without punctuation.
TAGGED = [
    ("0bsd", "0bsd"),
    ("afl-3.0", "afl 3 0"),
    ("agpl-3.0", "agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "apache 2 0"),
    ("artistic-2.0", "artistic 2 0"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsl-1.0", "bsl 1 0"),
    ("busl-1.1", "busl 1 1"),
    ("cc0-1.0", "cc0 1 0"),
    ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("ecl-2.0", "ecl 2 0"),
    ("epl-2.0", "epl 2 0"),
    ("eupl-1.2", "eupl 1 2"),
    ("gpl-2.0", "gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "gpl 3 0(?: only| or later)?"),
    ("isc", "isc"),
    ("lgpl-2.1", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl 3 0(?: only| or later)?"),
    ("mit", "mit"),
    ("mit-0", "mit 0"),
    ("mpl-2.0", "mpl 2 0"),
    ("ms-pl", "ms pl"),
    ("ncsa", "ncsa"),
    ("odbl-1.0", "odbl 1 0"),
    ("ofl-1.1", "ofl 1 1"),
    ("osl-3.0", "osl 3 0"),
    ("postgresql", "postgresql"),
    ("psf-2.0", "psf 2 0"),
    ("unlicense", "unlicense"),
    ("upl-1.0", "upl 1 0"),
    ("wtfpl", "wtfpl"),
    ("zlib", "zlib"),
]
TAG = "spdx license identifier"

# Opening words of full licence texts.
TEXTS = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification"),
    ("zlib", "as is without", r"this software is provided as is without any express or implied warranty"),
]

# What may stand before a name, with the strength and the confidence that it gives.
FORMS = [
    (3, 0.95, r"(?:licen[sc]ed|released|distributed|available|published|provided|made available) under "
              r"(?:the |a |an )?(?:terms of )?(?:the )?{name}"),
    (2, 0.9, r"(?:spdx )?licen[sc]e(?: identifier)? (?:is )?(?:the )?{name}"),
    (1, 0.6, r"{name}"),
]

# Every keyword or pattern implies one of these.
HINTS = ["licen", "cc by", "cc0", "gpl", "apache 2", "public domain", "cddl", "cecill", "eupl", "mpl", "wtfpl", "bsd",
         "creative commons", "hereby granted", "permission to use", "redistribution and use", "as is without",
         "mit no attribution", " epl", " gfdl"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    strength: int
    confidence: float


def rules() -> list[Rule]:
    """All rules in order: the counted phrases, then every name in every form, then tags and full texts."""
    named = [(label, phrase, phrase) for phrase, label in PHRASES.items()]
    return ([Rule(label, phrase, phrase, 0, 0.5) for phrase, label in PHRASES.items()]
            + [Rule(label, keyword, form.format(name=f"(?:{name})"), strength, confidence)
               for strength, confidence, form in FORMS for label, keyword, name in named + NAMES]
            # A tag may join several identifiers by "or" and "and".
            + [Rule(label, TAG, f"(?<={TAG} (?:[a-z0-9 ]{{1,80}} (?:or|and) )?){name}", 3, 1.0) for label, name in TAGGED]
            + [Rule(label, keyword, text, 3, 1.0) for label, keyword, text in TEXTS])


def _blanks(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def _matches(words: Column, table: list[Rule]) -> Column:
    """For each rule that matches: its number, and the words before each match and in it.

    ``split`` and ``regexp_extract_all`` go through the same matches, so the pieces between
    matches and the matches themselves alternate.
    """
    listed = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(f" {r.keyword}").alias("keyword"),
                                F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern")) for i, r in enumerate(table)])
    found = F.transform(
        F.filter(listed, lambda r: F.contains(words, r["keyword"])),
        lambda r: F.struct(
            r["rule"].alias("rule"),
            F.transform(F.split(words, r["pattern"], -1), _blanks).alias("before"),
            F.transform(F.regexp_extract_all(words, r["pattern"], F.lit(0)), _blanks).alias("inside")))
    return F.filter(found, lambda r: F.size(r["inside"]) > 0)


def license_notices(docs: DataFrame) -> DataFrame:
    """Licences that each row of ``docs (doc_id, text, ...)`` names.

    Returns ``doc_id, n_words, places`` (first word of every counted phrase, from 0, ascending),
    ``base_labels`` (their labels), ``labels`` (these and those of the kept detections), both
    distinct and sorted, ``detections`` (label, first word, end and confidence of those kept) and
    ``score`` (the greatest confidence, 0 without any).  NULL counts as empty.  Repeated rows and
    NULL ids get their own results, other columns are ignored, and an empty table gives an empty
    result.
    """
    table = rules()
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _NOT_WORD, " ")), F.lit(" "))
    hinted = F.exists(F.array(*map(F.lit, HINTS)), lambda h: F.contains(F.col("words"), h))
    scanned = settle(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
        .select("doc_id", F.when(F.col("words") == "  ", 0).otherwise(_blanks(F.col("words")) - 1).cast("long")
                .alias("n_words"), F.when(hinted, _matches(F.col("words"), table)).alias("found"))
        .withColumn("row", F.monotonically_increasing_id()))

    each = scanned.select("row", F.explode("found").alias("f")).select(
        "row", "f.rule", F.posexplode(F.arrays_zip("f.before", "f.inside")).alias("i", "m")).where("m.inside is not null")
    so_far = Window.partitionBy("row", "rule").orderBy("i")
    start = (F.sum(F.col("m.before") + F.col("m.inside")).over(so_far) - F.col("m.inside") - 1).cast("long")
    known = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.strength).alias("strength"),
                               F.lit(r.confidence).alias("confidence")) for r in table])
    placed = (each.withColumn("start", start).withColumn("end", F.col("start") + F.col("m.inside") + 1)
              .withColumn("r", F.element_at(known, F.col("rule") + 1)).select("row", "rule", "start", "end", "r.*"))
    # Ordered like this, whatever holds a detection comes before it.
    outer = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("strength"), "rule")
    before = outer.rowsBetween(Window.unboundedPreceding, -1)
    held = F.lit(False)
    for strength in sorted({r.strength for r in table}):
        reach = F.max(F.when(F.col("strength") >= strength, F.col("end"))).over(before)
        held = held | ((F.col("strength") == strength) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    counted = F.col("strength") == 0
    kept = ~F.col("held") & ~counted
    summed = (placed.withColumn("held", held).groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(counted, F.col("start")))).alias("places"),
        F.sort_array(F.collect_set(F.when(counted, F.col("label")))).alias("base_labels"),
        F.sort_array(F.collect_set(F.when(counted | kept, F.col("label")))).alias("labels"),
        F.sort_array(F.collect_list(F.when(kept, F.struct("start", "end", "label", "confidence")))).alias("detections"),
        F.max("confidence").alias("score")))
    none = F.array().cast("array<string>")
    return scanned.select("row", "doc_id", "n_words").join(summed, "row", "left").select(
        "doc_id", "n_words", F.coalesce("places", F.array().cast("array<long>")).alias("places"),
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"),
        "detections", F.coalesce("score", F.lit(0.0)).alias("score"))
