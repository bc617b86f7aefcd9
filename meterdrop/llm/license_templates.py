"""Wordings that declare a licence, as its publishers recommend them, and full texts."""

from __future__ import annotations

import re
from pathlib import Path

# licence identifier, wording
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files (the \"Software\"), to deal in the"
            " Software without restriction, including without limitation the rights to use, copy,"
            " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use"
                   " this file except in compliance with the License. You may obtain a copy of the"
                   " License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the"
                " terms of the GNU General Public License as published by the Free Software"
                " Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found"
                     " in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without"
                     " modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0"
                     " International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related"
                " rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the"
                " terms of the GNU General Public License as published by the Free Software"
                " Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the"
                " terms of the GNU General Public License version 2 as published by the Free Software"
                " Foundation."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the"
                 " terms of the GNU Library General Public License as published by the Free Software"
                 " Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the"
                 " terms of the GNU Lesser General Public License as published by the Free Software"
                 " Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the"
                 " terms of the GNU Lesser General Public License as published by the Free Software"
                 " Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the"
                 " terms of the GNU Affero General Public License as published by the Free Software"
                 " Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
                " If a copy of the MPL was not distributed with this file, You can obtain one at"
                " https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
                " \"License\"); you may not use this file except in compliance with the License. You may"
                " obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
            " without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0"
                     " International License."),
]


def _affero(text: str) -> str:
    """The GPL's text under the name of the Affero GPL, with that licence's section 13."""
    section = """  13. Remote Network Interaction; Use with the GNU General Public License.

  Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network
an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge.

"""
    text = re.sub(r"(?i)(GNU) (General Public License)", r"\1 Affero \2", text)
    return re.sub(r"(?s)  13\. Use with.*?(?=  14\. )", lambda _: section, text)


def _attribution(text: str, non_commercial: bool) -> str:
    """The ShareAlike text without its condition on adaptations, if asked for non-commercial use."""
    name = "Attribution-NonCommercial" if non_commercial else "Attribution"
    text = re.sub(r"(?s)\n  b\. ShareAlike\..*?(?=\nSection 4)", "\n", text)
    text = re.sub(r"(?s)\n  c\. BY-SA Compatible.*?(?=\n  d\. )", "\n", text)
    text = re.sub(r"(?s)\n  g\. License Elements.*?(?=\n  h\. )", "\n", text)
    text = text.replace("Attribution-ShareAlike", name)
    if non_commercial:
        text = text.replace("\n  h. ", """
  NonCommercial means not primarily intended for or directed towards commercial advantage or
  monetary compensation.

  h. """, 1).replace("in part; and", "in part, for NonCommercial purposes only; and").replace(
            "Adapted Material.", "Adapted Material for NonCommercial purposes only.", 1)
    return text


def full_texts() -> list[tuple[str, str]]:
    """Licence identifier and full text.  Three are made from the text of a sister licence."""
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8")
             for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    texts["AGPL-3.0"] = _affero(texts["GPL-3.0"])
    for name, non_commercial in (("CC-BY-4.0", False), ("CC-BY-NC-4.0", True)):
        texts[name] = _attribution(texts["CC-BY-SA-4.0"], non_commercial)
    return list(texts.items())
