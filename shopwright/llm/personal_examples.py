"""Made-up sentences with and without personal data, to learn from.

In the formats below, ``#`` stands for any digit, ``~`` for any hexadecimal one
and ``@`` for any capital letter. No value in the sentences belongs to a real
person.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Ways to write each kind of personal data, and words that lead up to it.
FORMATS = {
    "email": ("@@@@ (at) @@@@@@ (dot) com", "@@@.@@@@ [at] @@@@@ [dot] org", "@@@@## (at) @@@@@.net", "@@@ {at} @@@@@@@ {dot} de"),
    "ip": ("~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~", "~~~~:db~:~~:~~:~:~:~~:~"),
    "card": ("#### #### #### ####", "####-####-####-####", "3### ###### #####", "################"),
    "phone": ("(###) ###-####", "###-###-####", "0# ## ## ## ##", "0### ######", "### ### ###", "###.###.####", "0##/#######"),
    "account": ("@@## #### #### #### #### ##", "@@####################", "@@## #### #### #### #### #### ###"),
    "identity": ("###-##-####", "# ## ## ## ### ### ##", "########@"),
    "birth": ("##/##/19##", "##.##.19##", "19##-##-##", "##-##-20##"),
}
LEADS = {
    "email": ("mail", "write to", "contact", "reach me:", "courriel", "correo", "e-mail:", ""),
    "ip": ("ip", "from host", "client address", "adresse ip", "login from", ""),
    "card": ("card", "visa", "credit card number", "carte bancaire", "tarjeta", "kreditkarte", "mastercard:"),
    "phone": ("call", "tel.", "phone:", "mobile", "fax", "téléphone", "telefon", "teléfono", "handy", "whatsapp", "my number is"),
    "account": ("iban", "bank account", "compte", "konto", "cuenta", "transfer to", ""),
    "identity": ("ssn", "social security number", "passport no.", "dni", "personalausweis", "sécurité sociale", "national id"),
    "birth": ("born on", "date of birth:", "dob", "né le", "née le", "geboren am", "nacido el", "birthday"),
}
# Numbers that look alike but belong to nobody.
OTHER_FORMATS = (
    "########", "##########", "################", "####-####", "### ### ###", "#.#.##.####", "###-#-##-######-#", "20##-##-##",
    "##.##.20##", "##/##/20##", "####.##.##.###", "##:##:##:##", "# ### ###.##", "#######", "###-##-####", "###-###-####",
    "####### #######", "#### #### #### ####", "@@##-####-####", "@@### ####", "#, ##, ##, ###, ##", "0.########", "##.###.###",
)
OTHER_LEADS = (
    "order", "invoice no.", "isbn", "version", "total", "page", "ref", "ticket", "tracking", "serial", "article", "between", "in",
    "commande", "rechnung", "pedido", "facture", "part no.", "model", "build", "score", "population", "on", "since", "price", "sku",
    "", "", "", "", "",
)
FILLER = ("the", "and", "was", "il", "der", "para", "with", "report", "new", "maison", "haus", "casa", "please", "then", "it", "now")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _pick(choices: Sequence[str], rng: np.random.Generator) -> str:
    return choices[rng.integers(len(choices))]


def _fill(shape: str, rng: np.random.Generator) -> str:
    """``shape`` with random digits and letters."""
    signs = {"#": "0123456789", "~": "0123456789abcdef", "@": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return "".join(_pick(signs[c], rng) if c in signs else c for c in shape)


def _value(kind: str | None, rng: np.random.Generator) -> str:
    value = _fill(_pick(FORMATS[kind] if kind else OTHER_FORMATS, rng), rng)
    if kind == "email":
        return value.lower()
    if kind == "card":  # the last digit checks the others
        return next(v for d in "0123456789" if passes_luhn("".join(filter(str.isdigit, v := value[:-1] + d))))
    return value


def sentences(count: int, seed: int = 0) -> list[tuple[str, str | None, int, int]]:
    """``count`` sentences as ``text, kind, start, end``; the kind is null where nothing is personal."""
    rng = np.random.default_rng(seed)
    made = []
    for _ in range(count):
        kind = _pick(list(FORMATS), rng) if rng.random() < 0.5 else None
        lead = _pick(LEADS[kind] if kind else OTHER_LEADS, rng)
        words = [_pick(FILLER, rng) for _ in range(rng.integers(4, 16))]
        half = len(words) // 2
        before = " ".join([*words[:half], *[lead.title() if rng.random() < 0.3 else lead] * bool(lead), ""])
        value = _value(kind, rng)
        text = f"{before}{value}{_pick(['', '.', ',', '!', ')'], rng)} {' '.join(words[half:])}"
        made.append((text, kind, len(before), len(before) + len(value)))
    return made
