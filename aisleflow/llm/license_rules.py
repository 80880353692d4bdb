"""Signature rules for licence detection.

A signature is a regular expression matched against normalised text: lower-cased words joined by
single spaces, so ``GPL-2.0+`` becomes ``gpl 2 0``. It starts with a literal keyword and ends on a
word boundary. ``~`` matches the space before a version number, with an optional "version" or "v".
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A signature with its licence label and a priority (1 to 100) used as a confidence score."""

    label: str
    signature: str
    priority: int

    @property
    def keyword(self) -> str:
        """The literal word that every match starts with."""
        if not (
            match := re.match(r"[^\x00-/:-`{-\x7f]+(?=$|[ ~]|\( )", self.signature)
        ):
            raise ValueError(
                f"The signature {self.signature!r} must start with a literal word"
            )
        return match[0]

    @property
    def pattern(self) -> str:
        """The signature expanded to a regular expression anchored at the keyword."""
        return "^" + self.signature.replace("~", "( version| ver| v)? v?") + "(?= |$)"


# Machine-readable SPDX tags, declared explicitly by the author.
_SPDX_TAGS = """
0bsd                spdx license identifier 0bsd
agpl-3.0            spdx license identifier agpl 3 0( only| or later)?
apache-2.0          spdx license identifier apache 2 0( with llvm exception)?
artistic-2.0        spdx license identifier artistic 2 0
bsd-2-clause        spdx license identifier bsd 2 clause
bsd-3-clause        spdx license identifier bsd 3 clause
bsd-4-clause        spdx license identifier bsd 4 clause
bsl-1.0             spdx license identifier bsl 1 0
busl-1.1            spdx license identifier busl 1 1
cc-by-4.0           spdx license identifier cc by 4 0
cc-by-sa            spdx license identifier cc by sa [1-4] [05]
cc0-1.0             spdx license identifier cc0 1 0
cddl                spdx license identifier cddl 1 [01]
epl-1.0             spdx license identifier epl 1 0
epl-2.0             spdx license identifier epl 2 0
eupl                spdx license identifier eupl 1 [0-2]
gpl-2.0             spdx license identifier gpl 2 0( only| or later)?
gpl-3.0             spdx license identifier gpl 3 0( only| or later)?
isc                 spdx license identifier isc
lgpl-2.1            spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0            spdx license identifier lgpl 3 0( only| or later)?
mit                 spdx license identifier mit
mit-0               spdx license identifier mit 0
mpl-2.0             spdx license identifier mpl 2 0
unlicense           spdx license identifier unlicense
zlib                spdx license identifier zlib
"""

# URLs of the published licences.
_LICENSE_URLS = """
agpl-3.0            gnu org licenses agpl( 3 0)?
apache-1.1          apache org licenses license 1 1
apache-2.0          apache org licenses license 2 0
bsd-2-clause        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource org licenses? bsd 3 clause
bsl-1.0             boost org license 1 0
cc-by               creativecommons org licenses by [12] [05]
cc-by-3.0           creativecommons org licenses by 3 0
cc-by-4.0           creativecommons org licenses by 4 0
cc-by-nc            creativecommons org licenses by nc
cc-by-nc-nd         creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa         creativecommons org licenses by nc sa
cc-by-nd            creativecommons org licenses by nd
cc-by-sa            creativecommons org licenses by sa
cc0-1.0             creativecommons org publicdomain zero 1 0
epl-1.0             eclipse org legal epl v10
epl-2.0             eclipse org legal epl (v20|2 0)
gfdl                gnu org (licenses|copyleft) fdl
gpl                 gnu org (licenses|copyleft) gpl
gpl-2.0             gnu org licenses( old licenses)? gpl 2 0
gpl-3.0             gnu org licenses gpl 3 0
isc                 opensource org licenses? isc
lgpl                gnu org (licenses lgpl|copyleft lesser)
lgpl-2.1            gnu org licenses( old licenses)? lgpl 2 1
lgpl-3.0            gnu org licenses lgpl 3 0
mit                 opensource org licenses? mit( license)?
mpl-1.1             mozilla org mpl( mpl)? 1 1
mpl-2.0             mozilla org( en us)? mpl 2 0
odbl-1.0            opendatacommons org licenses odbl
odc-by-1.0          opendatacommons org licenses by
ofl-1.1             scripts sil org ofl
ogl-uk              nationalarchives gov uk doc open government licence
pddl-1.0            opendatacommons org licenses pddl
unlicense           unlicense org
"""

# Excerpts from the licence texts and their standard notices.
_LICENSE_TEXTS = """
0bsd                permission to use copy modify and or distribute this software for any purpose \
                    with or without fee is hereby granted the software
agpl-3.0            gnu affero general public license as published by the free software foundation \
                    (either )?version 3
apache-1.1          includes software developed by the apache software foundation
apache-2.0          licensed to the apache software foundation( asf)? under one or more contributor
beerware            stuff is worth it you can buy (me|us) a beer in return
bsd                 redistribution and use in source and binary forms with or without modification \
                    are permitted
bsd-3-clause        neither the names? of( [^ ]+){1,8} nor the names of (its|their) contributors \
                    may be used to endorse
bsd-4-clause        advertising materials mentioning features or use of this software must display
bsl-1.0             permission is hereby granted free of charge to any person or organization \
                    obtaining a copy
cc0-1.0             waived all copyright and related (or|and) neighbou?ring rights
cc0-1.0             dedicated all copyright and related and neighbou?ring rights
fsfap               copying and distribution of this file with or without modification are \
                    permitted in any medium without royalty
gfdl                permission is granted to copy distribute and or modify this document under the \
                    terms of the gnu free documentation license
gpl-1.0             gnu general public license as published by the free software foundation \
                    (either )?version 1
gpl-2.0             gnu general public license as published by the free software foundation \
                    (either )?version 2
gpl-3.0             gnu general public license as published by the free software foundation \
                    (either )?version 3
hpnd                permission to use copy modify and distribute this software and its \
                    documentation for any purpose (and )?without fee is hereby granted
isc                 permission to use copy modify and (or )?distribute this software for any \
                    purpose with or without fee is hereby granted provided
json                software shall be used for good not evil
lgpl-2.0            gnu library general public license as published by the free software \
                    foundation (either )?version 2
lgpl-2.1            gnu lesser general public license as published by the free software foundation \
                    (either )?version 2 1
lgpl-3.0            gnu lesser general public license as published by the free software foundation \
                    (either )?version 3
mit                 permission is hereby granted free of charge to any person obtaining a copy of \
                    this software
mpl-2.0             copy of the mpl was not distributed with this file
ncsa                deal with the software without restriction
ofl-1.1             permission is hereby granted free of charge to any person obtaining a copy of \
                    the font software
openssl             includes software developed by the openssl project
postgresql          permission to use copy modify and distribute this software and its \
                    documentation for any purpose without fee and without a written agreement
unicode             permission is hereby granted free of charge to any person obtaining a copy of \
                    (the unicode )?data files
unlicense           unencumbered software released into the public domain
zlib                altered source versions must be plainly marked as such
"""

# Licence names that identify a specific version or variant.
_EXACT_NAMES = """
afl-3.0             academic free licen[cs]e( afl)?~3( 0)?
agpl-3.0            gnu affero (general public licen[cs]e|gpl)( agpl)?~3( 0)?
agpl-3.0            agpl~3( 0)?
agpl-3.0            agplv3
apache-1.1          apache( software)?( licen[cs]e)?~1 1
apache-2.0          apache( software| public)? licen[cs]e~2( 0)?
apache-2.0          apache~2( 0)? licen[cs]ed?
apsl-2.0            apple public source licen[cs]e~2( 0)?
artistic-1.0        artistic licen[cs]e~1( 0)?
artistic-2.0        artistic licen[cs]e~2( 0)?
bsd-2-clause        bsd (2|two) clause( licen[cs]e)?
bsd-2-clause        simplified bsd licen[cs]e
bsd-2-clause        freebsd licen[cs]e
bsd-3-clause        bsd (3|three) clause( licen[cs]e)?
bsd-3-clause        modified bsd licen[cs]e
bsd-3-clause        revised bsd licen[cs]e
bsd-4-clause        bsd (4|four) clause( licen[cs]e)?
0bsd                bsd zero clause( licen[cs]e)?
bsl-1.0             boost software licen[cs]e(~1 0)?
busl-1.1            business source licen[cs]e(~1 1)?
cc-by-3.0           cc by~3 0
cc-by-3.0           creative commons attribution( licen[cs]e)?~3 0
cc-by-4.0           cc by~4 0
cc-by-4.0           creative commons attribution( licen[cs]e)?~4 0
cc-by-nc            cc by nc(~[1-4] [05])?
cc-by-nc            creative commons attribution non ?commercial
cc-by-nc            creative commons namensnennung (nicht kommerziell|keine kommerzielle nutzung)
cc-by-nc            creative commons attribution pas d.utilisation commerciale
cc-by-nc            creative commons (atribución|reconocimiento) no ?comercial
cc-by-nc-nd         cc by nc nd(~[1-4] [05])?
cc-by-nc-nd         creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa         cc by nc sa(~[1-4] [05])?
cc-by-nc-sa         creative commons attribution non ?commercial share ?alike
cc-by-nd            cc by nd(~[1-4] [05])?
cc-by-nd            creative commons attribution no ?deriv(s|atives|ative works)
cc-by-nd            creative commons namensnennung keine bearbeitung(en)?
cc-by-sa            cc by sa(~[1-4] [05])?
cc-by-sa            creative commons attribution share ?alike
cc-by-sa            creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-sa            creative commons attribution partage dans les mêmes conditions
cc-by-sa            creative commons (atribución|reconocimiento) compartir ?igual
cc0-1.0             cc0( 1 0)?( universal)?
cc0-1.0             creative commons (zero|cc0|public domain dedication)
cdla-permissive     community data licen[cs]e agreement permissive
cdla-sharing        community data licen[cs]e agreement sharing
cecill-b            cecill b
cecill-c            cecill c
dl-de-by-2.0        datenlizenz deutschland namensnennung~2 0
dl-de-zero-2.0      datenlizenz deutschland zero~2 0
ecl-2.0             educational community licen[cs]e~2( 0)?
elastic-2.0         elastic licen[cs]e~2( 0)?
epl-1.0             eclipse public licen[cs]e( epl)?~1( 0)?
epl-2.0             eclipse public licen[cs]e( epl)?~2( 0)?
etalab-2.0          licence ouverte( open licen[cs]e)?( etalab)?~2 0
gfdl-1.2            gnu free documentation licen[cs]e~1 2
gfdl-1.3            gnu free documentation licen[cs]e~1 3
gpl-1.0             gnu (general public licen[cs]e|gpl)( gpl)?~1( 0)?
gpl-2.0             gnu (general public licen[cs]e|gpl)( gpl)?~2( 0)?
gpl-2.0             gpl~2( 0)?
gpl-2.0             gplv2
gpl-3.0             gnu (general public licen[cs]e|gpl)( gpl)?~3( 0)?
gpl-3.0             gpl~3( 0)?
gpl-3.0             gplv3
lgpl-2.0            gnu library general public licen[cs]e( lgpl)?~2( 0)?
lgpl-2.1            gnu (lesser general public licen[cs]e|lgpl)( lgpl)?~2 1
lgpl-2.1            lgpl~2 1
lgpl-2.1            lgplv2 1
lgpl-3.0            gnu (lesser general public licen[cs]e|lgpl)( lgpl)?~3( 0)?
lgpl-3.0            lgpl~3( 0)?
lgpl-3.0            lgplv3
mit-0               mit no attribution( licen[cs]e)?
mpl-1.1             mozilla public licen[cs]e( mpl)?~1 1
mpl-1.1             mpl~1 1
mpl-2.0             mozilla public licen[cs]e( mpl)?~2( 0)?
mpl-2.0             mpl~2 0
ms-pl               microsoft public licen[cs]e
ms-rl               microsoft reciprocal licen[cs]e
mulanpsl-2.0        mulan (permissive software licen[cs]e|psl)~2
odbl-1.0            open( data commons open)? database licen[cs]e( odbl)?
odc-by-1.0          open data commons attribution licen[cs]e
ofl-1.1             sil open font licen[cs]e(~1 1)?
osl-3.0             open software licen[cs]e( osl)?~3( 0)?
pddl-1.0            public domain dedication and licen[cs]e
php-3               php licen[cs]e~3 01?
polyform-nc         polyform noncommercial licen[cs]e
sspl-1.0            server side public licen[cs]e
upl-1.0             universal permissive licen[cs]e
zpl-2.1             zope public licen[cs]e( zpl)?~2 1
"""

# Licence or licence family names without a version.
_NAMES = """
agpl                gnu affero (general public licen[cs]e|gpl)
agpl                affero (general public licen[cs]e|gpl)
apache              apache( software)? licen[cs]ed?
artistic            perl artistic licen[cs]e
bsd                 bsd( style| like)? licen[cs]ed?
cc-by               cc by
cc-by               creative commons (attribution|namensnennung|atribución|reconocimiento)
cddl                common development and distribution licen[cs]e
cecill              cecill( free software)? licen[cs]e
cpl                 common public licen[cs]e
epl                 eclipse public licen[cs]e
eupl                european union public licen[cs]e
free-art            licence art libre
gfdl                gnu (free documentation licen[cs]e|fdl)
gpl                 gnu (general public licen[cs]e|public licen[cs]e|gpl)
gpl                 licence publique générale gnu
gpl                 licencia pública general (de )?gnu
isc                 isc licen[cs]ed?
lgpl                gnu ((lesser|library) general public licen[cs]e|lgpl)
lppl                latex project public licen[cs]e
mit                 mit( x11| style)? licen[cs]ed?
mit                 expat licen[cs]e
mit                 licence mit
mit                 licencia mit
ncsa                illinois( ncsa)? open source licen[cs]e
ogl-uk              open government licence(?! canada)
ogl-canada          open government licence canada
openrail            openrail( m)? licen[cs]e
openssl             openssl licen[cs]e
postgresql          postgresql licen[cs]e
psf                 python software foundation licen[cs]e
ruby                ruby licen[cs]e
vim                 vim licen[cs]e
w3c                 w3c (software|document)( and document)?( notice and)? licen[cs]e
wtfpl               wtfpl
zlib                zlib( libpng)? licen[cs]e
"""

# Statements that grant or withhold rights without naming a licence.
_STATEMENTS = """
no-ai-training      used (to train|for training)( any)? (ai|artificial intelligence|machine \
                    learning)( models| systems| technologies)? without
no-ai-training      text and data mining( [^ ]+){0,6} (prohibited|reserved)
no-redistribution   redistribution is( strictly)? (prohibited|forbidden|not permitted)
non-commercial      noncommercial (use|purposes) only
non-commercial      non commercial (use|purposes) only
non-commercial      commercial use is( strictly)? (prohibited|forbidden|not (permitted|allowed))
proprietary         all rights reserved
proprietary         alle rechte vorbehalten
proprietary         tous droits réservés
proprietary         todos los derechos reservados
proprietary         todos os direitos reservados
proprietary         tutti i diritti( sono)? riservati
proprietary         proprietary and confidential
proprietary         confidential and proprietary
proprietary         unauthorized (copying|reproduction|distribution)( [^ ]+){0,8} prohibited
proprietary         publication may be reproduced( [^ ]+){0,28} without( [^ ]+){0,3} permission
public-domain       released (in)?to the public domain
public-domain       dedicated to the public domain
public-domain       placed in(to)? the public domain
public-domain       public domain mark
"""

# Bare abbreviations, which may be false positives.
_HINTS = """
agpl                agpl
cc                  creative commons
cddl                cddl
eupl                eupl
gfdl                gfdl
gpl                 gpl
lgpl                lgpl
odbl-1.0            odbl
unlicense           unlicense
"""


def _parse_rules(table: str, priority: int) -> list[Rule]:
    lines = [line.split() for line in table.strip().splitlines()]
    return [Rule(label, " ".join(signature), priority) for label, *signature in lines]


RULES = (
    *_parse_rules(_SPDX_TAGS, 100),
    *_parse_rules(_LICENSE_URLS, 95),
    *_parse_rules(_LICENSE_TEXTS, 90),
    *_parse_rules(_EXACT_NAMES, 80),
    *_parse_rules(_NAMES, 60),
    *_parse_rules(_STATEMENTS, 50),
    *_parse_rules(_HINTS, 30),
)

# Literal phrases reported at every occurrence, independently of rule matches.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
