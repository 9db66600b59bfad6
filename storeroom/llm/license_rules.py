"""Signature rules for licence and copyright notices.

Every rule is a regular expression over normalised text: lower-case words with
one space between them. ``keyword`` is text that every match contains, so a
document without it never meets the expression. A higher ``priority`` stands for
stronger evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

GRANT, TITLE, HINT = 3, 2, 1


@dataclass(frozen=True)
class LicenseRule:
    label: str
    priority: int
    keyword: str
    pattern: str
    # A base rule is reported even where a stronger rule covers it.
    base: bool = False


BASE_RULES = (
    LicenseRule("cc-by", HINT, " cc by ", "cc by", True),
    LicenseRule("gpl", HINT, " general public license ", "general public license", True),
    LicenseRule("reserved", HINT, " all rights reserved ", "all rights reserved", True),
)

# Label, keyword and the names by which notices call each licence.
LICENSE_NAMES = (
    ("mit", " mit ", "mit(?: expat| x11)?"),
    ("mit-0", " mit ", "mit (?:no attribution|0)"),
    ("apache-2.0", " apache ", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", " apache ", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-1.0", " apache ", "apache(?: software)?(?: license)?(?: version)? 1 0"),
    ("bsd", " bsd ", "bsd(?: style)?"),
    ("bsd-2-clause", "bsd ", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", " bsd ", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", " bsd ", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)"),
    ("gpl", " gnu ", "gnu (?:general public|gpl)"),
    ("gpl-2.0", " gpl", "(?:gnu )?gpl ?(?:v|version )?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", " gpl", "(?:gnu )?gpl ?(?:v|version )?3(?: 0)?(?: only| or later)?"),
    ("lgpl", " general public ", "(?:gnu )?(?:lesser|library) general public"),
    ("lgpl-2.1", " lgpl", "(?:gnu )?lgpl ?(?:v|version )?2(?: 1)?(?: only| or later)?"),
    ("lgpl-3.0", " lgpl", "(?:gnu )?lgpl ?(?:v|version )?3(?: 0)?(?: only| or later)?"),
    ("agpl", " affero ", "(?:gnu )?affero general public"),
    ("agpl-3.0", " agpl", "(?:gnu )?agpl ?(?:v|version )?3(?: 0)?(?: only| or later)?"),
    ("gfdl", " free documentation ", "(?:gnu )?free documentation"),
    ("mpl-1.1", " mozilla ", "mozilla public(?: license)?(?: version)? 1 1"),
    ("mpl-2.0", " mozilla ", "mozilla public(?: license)?(?: version)?(?: 2 0)?"),
    ("epl-1.0", " eclipse ", "eclipse public(?: license)?(?: version| v)? ?1 0"),
    ("epl-2.0", " eclipse ", "eclipse public(?: license)?(?: version| v)?(?: ?2 0)?"),
    ("edl-1.0", " eclipse ", "eclipse distribution"),
    ("cddl", " development and distribution ", "common development and distribution"),
    ("cpl-1.0", " common public ", "common public"),
    ("isc", " isc ", "isc"),
    ("zlib", " zlib ", "zlib(?: libpng)?"),
    ("libpng", " libpng ", "libpng"),
    ("unlicense", " unlicense ", "unlicense"),
    ("wtfpl", " wtfpl ", "wtfpl"),
    ("artistic", " artistic ", "(?:perl )?artistic"),
    ("artistic-2.0", " artistic ", "artistic(?: license)? 2 0"),
    ("python", " python software ", "python software foundation"),
    ("postgresql", " postgresql ", "postgresql"),
    ("boost", " boost ", "boost software"),
    ("openssl", " openssl ", "openssl"),
    ("php", " php ", "php"),
    ("ruby", " ruby ", "ruby"),
    ("ofl-1.1", " open font ", "(?:sil )?open font"),
    ("eupl", " european union ", "european union public"),
    ("cecill", " cecill ", "cecill(?: b| c)?"),
    ("osl-3.0", " open software ", "open software"),
    ("afl-3.0", " academic free ", "academic free"),
    ("ms-pl", " microsoft public ", "microsoft public"),
    ("ms-rl", " microsoft reciprocal ", "microsoft reciprocal"),
    ("ncsa", " ncsa ", "(?:university of illinois )?ncsa"),
    ("odbl", " open database ", "open database"),
    ("odc-by", " open data commons ", "open data commons attribution"),
    ("pddl", " public domain dedication ", "(?:open data commons )?public domain dedication(?: and)?"),
    ("ogl", " open government ", "open government"),
    ("cc0", " cc0 ", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", " creative commons ", "creative commons attribution(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-sa", " creative commons ", "creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nd", " creative commons ", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", " creative commons ", "creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-sa", " creative commons ", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-nd", " creative commons ", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?"),
)

# Sentences that name a licence, from the strongest evidence to the weakest.
NAME_FORMS = (
    (GRANT, "(?:licensed|released|distributed|published|available|provided|covered|redistributed|shared) under "
            "(?:the |a )?(?:terms (?:of|and conditions of) (?:the )?)?{name}(?: (?:license|licence))?"),
    (GRANT, "subject to the (?:terms|conditions) of the {name} (?:license|licence)"),
    (TITLE, "(?:the )?{name} (?:license|licence)"),
    (TITLE, "(?:license|licence)(?: is| type| name)? {name}"),
)

# Notices in words of their own.
NOTICES = (
    LicenseRule("mit", GRANT, " free of charge ", "permission is hereby granted free of charge to any person obtaining a copy"),
    LicenseRule("isc", GRANT, " permission to use ", "permission to use copy modify and or distribute this software for any purpose"),
    LicenseRule("bsd", GRANT, " redistribution and use ", "redistribution and use in source and binary forms with or without modification"),
    LicenseRule("gpl", GRANT, " free software ", "this (?:program|library) is free software you can redistribute it and or modify it"),
    LicenseRule("apache-2.0", GRANT, " in compliance with ", "you may not use this file except in compliance with the license"),
    LicenseRule("zlib", GRANT, " as is ", "this software is provided as is without any express or implied warranty"),
    LicenseRule("unlicense", GRANT, " unencumbered ", "this is free and unencumbered software released into the public domain"),
    LicenseRule("public-domain", GRANT, " public domain ", "(?:released|placed|dedicated|put) (?:in|into|to) the public domain"),
    LicenseRule("public-domain", TITLE, " public domain ", "(?:is|are) in the public domain"),
    LicenseRule("cc-by", TITLE, " cc by ", "cc by [1-4] [05]"),
    LicenseRule("cc-by-sa", TITLE, " cc by sa ", "cc by sa(?: [1-4] [05])?"),
    LicenseRule("cc-by-nd", TITLE, " cc by nd ", "cc by nd(?: [1-4] [05])?"),
    LicenseRule("cc-by-nc", TITLE, " cc by nc ", "cc by nc(?: [1-4] [05])?"),
    LicenseRule("cc-by-nc-sa", TITLE, " cc by nc sa ", "cc by nc sa(?: [1-4] [05])?"),
    LicenseRule("cc-by-nc-nd", TITLE, " cc by nc nd ", "cc by nc nd(?: [1-4] [05])?"),
    LicenseRule("spdx", TITLE, " spdx ", "spdx license identifier [^ ]+(?: [0-9]+)*"),
    LicenseRule("copyright", HINT, "copyright ", "(?:© ?)?copyright(?: c| ©)? ©?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?"),
    LicenseRule("copyright", HINT, "©", "© ?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?"),
    LicenseRule("copyright", HINT, "copyright ", "(?:c |© ?)?copyright (?:© )?(?:by|held by|owned by) [^ ]+"),
    LicenseRule("reserved", HINT, " rights reserved ", "(?:some|no) rights reserved"),
    LicenseRule("proprietary", TITLE, " proprietary ", "(?:confidential and proprietary|proprietary and confidential)"),
    LicenseRule("proprietary", TITLE, " prohibited ", "(?:unauthorized|unauthorised) (?:copying|use|reproduction|distribution)(?: [^ ]+){0,8} prohibited"),
    LicenseRule("no-copy", TITLE, " may not be ", "may not be (?:copied|reproduced|redistributed|rewritten)"),
    LicenseRule("no-copy", TITLE, " written permission ", "without (?:the )?(?:prior |express )?written permission"),
    LicenseRule("non-commercial", HINT, "commercial use ", "(?:for non ?commercial use only|no commercial use|not for commercial use)"),
)

# Every match of every rule contains one of these, so most documents need no further look.
SIGNS = (" under ", " licen", "copyright ", "©", " reserved ", " cc by ", " permission ", " public domain ", " redistribution ",
         " proprietary ", "commercial use ", " prohibited ", " free software ", " as is ", " may not be ")

LICENSE_RULES = BASE_RULES + NOTICES + tuple(
    LicenseRule(label, priority, keyword, form.format(name=name))
    for label, keyword, name in LICENSE_NAMES for priority, form in NAME_FORMS)
