"""Java regular expressions for PII detection."""

from typing import NamedTuple


class Rule(NamedTuple):
    """Patterns for a ``kind`` of PII: a retained, non-identifying prefix (``lead``) and a ``value``."""

    kind: str
    lead: str
    value: str


# Word boundaries: in space-delimited scripts, an entity cannot start or end inside a word.
_WORD_CHAR = r"[0-9A-Za-zÀ-ԯ]"
START = f"(?<!{_WORD_CHAR})"
END = f"(?!{_WORD_CHAR})"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HAS_DIGIT = r"(?=[^\s\"']{0,200}\d)"
# Distinguish assignments from prose, which has spaces around an equals sign and no quotes after it.
_IS_ASSIGNED = r"(?<=\S=|[\"'])"
_NO_YEARS = r"(?!(?:(?:19|20)\d\d[ -]){3})"

# If several rules match at the same position, the first takes precedence.
RULES = (
    Rule(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    Rule(
        "secret",
        r"(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)"
        r"[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?",
        rf"(?:{_HAS_DIGIT}|{_IS_ASSIGNED})[\w+/-][\w+/.!@#$%^&*=-]{{6,}}[A-Za-z0-9=]",
    ),
    Rule(
        "secret",
        "AKIA|ASIA|AIza|gh[pousr]_|sk-|sk_live_|xox[abps]-",
        _HAS_DIGIT + r"[\w-]{15,}[A-Za-z0-9]",
    ),
    Rule(
        "iban",
        "",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){1,6}"
        r"(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?",
    ),
    Rule(
        "card", "", _NO_YEARS + r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
    ),
    Rule("ssn", "", r"\d{3}-\d\d-\d{4}"),
    Rule("ipv4", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    Rule(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    Rule("ipv6", "", rf"(?:200[12]|(?i:fe80|f[cdf][0-9a-f]\d)):(?::{_HEXTET}){{1,6}}"),
    Rule("phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"),
    Rule("phone", r"\+(?:\d{1,3}[ .-]|1|\d\d)", r"\(?\d(?:\)?[ .-]?\(?\d){6,11}"),
    Rule("phone", "0", r"\d{2,4}[ /-]\d{3,4} ?\d{3,4}|[1-9](?:[ .]\d\d){4}"),
)

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Aisha Alice Amanda Angela Anna Barbara Camille Carmen Catherine "
    "Charlotte Claire Claudia Deborah Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen Ingrid "
    "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary "
    "Melissa Michelle Monika Nancy Nicole Olivia Patricia Petra Priya Rachel Rebecca Sabine Sandra "
    "Sarah Sophie Stephanie Susan Ursula",
    (
        "latin",
        "male",
    ): "Ahmed Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles "
    "Christopher Daniel David Diego Edward François George Giuseppe Hans Hiroshi Jacques James "
    "Jason Javier John José Joseph Joshua Juan Kenneth Kevin Klaus Louis Luis Manuel Matthew "
    "Michael Miguel Mohammed Nicolas Omar Pablo Paul Pedro Peter Pierre Rahul Richard Robert Ryan "
    "Stefan Steven Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
}
# Common family names, excluding those that are also ordinary words.
FAMILY_NAMES = (
    "Anderson Chen Davis Dubois Fernández García González Hernández Jackson Johnson Jones Khan Kim "
    "Kumar Lefebvre López Martínez Moreau Müller Nguyen Patel Pérez Robinson Rodríguez Rossi "
    "Sánchez Schmidt Schneider Sharma Silva Singh Smith Suzuki Taylor Thompson Wang Williams Wilson"
)
# The most common Chinese family names, and characters used in female and male given names.
HAN_FAMILY = "王李张刘陈杨赵吴徐孙"
HAN_FEMALE = "芳娜敏静丽娟艳玲婷霞秀"
HAN_MALE = "伟强磊军勇杰涛超刚鹏浩"
# Honorifics in English, German, French and Spanish.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra",
    "male": "Mr Herr Monsieur Señor Sr",
    None: "Dr Prof",
}
# Particles that connect the parts of a name.
PARTICLES = "al bin da de del della den der di dos du la las le los van von"
# Function words in the same languages, capitalised only by position (e.g. at a sentence start).
FUNCTION_WORDS = (
    "About After All Also An And Are As At But By For From Has Have He Her Here His How If In Is "
    "It Its My No Not Now Of On Or Our Please She So Thank Thanks That The Their Then There These "
    "They This To Was We Were What When Where Which Who Why With Yes You Your Aber Auch Das Dem "
    "Der Die Ein Eine Er Es Ich Im Ist Mit Nicht Sie Und Wir Avec Ce Dans Elle Est Et Il Je Les "
    "Mais Nous Pour Un Une Vous Con Ella En Para Pero Por Que Una"
)


def _build_alternation(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


# A name word to replace with a surrogate. Initials, particles and the O' of O'Brien are preserved.
NAME_WORD = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
HAN_NAME = f"[{HAN_FAMILY}][{HAN_FEMALE}{HAN_MALE}]{{1,2}}"

_TITLE = _build_alternation(*TITLES.values())
_NAME = rf"(?!{_build_alternation(FUNCTION_WORDS, *TITLES.values())}{END})(?:[OD]['’])?{NAME_WORD}{END}"
_NAME_SEPARATOR = rf"(?:-| (?:\p{{Lu}}\. ?)*+(?:{_build_alternation(PARTICLES)} )*+)"
# Most capitalised words are not followed by another, so this lookahead skips the name lists early.
_NAME_CONTINUATION = rf"(?=\p{{L}}++\.?{_NAME_SEPARATOR}\p{{Lu}})"
_NAME_PREFIXES = (
    rf"(?:{_TITLE}\.? )++(?:\p{{Lu}}\. ?)*+",
    rf"(?={_build_alternation(*GIVEN_NAMES.values())}{_NAME_SEPARATOR}{_NAME})",
    rf"(?<=[\p{{Ll}},] )(?={NAME_WORD}{_NAME_SEPARATOR}{_build_alternation(FAMILY_NAMES)}{END})",
)

# Group 1 captures a name: a run of capitalised words that follows a title, starts with a known
# given name, or starts mid-sentence with the word before a known family name.
PERSON = rf"(?=\p{{Lu}}){START}{_NAME_CONTINUATION}(?:{'|'.join(_NAME_PREFIXES)})({_NAME}(?:{_NAME_SEPARATOR}{_NAME})*+)"
# Group 1 captures a given name whose gender can be inferred from the title.
TITLED_NAME_BY_GENDER = {
    gender: rf"{START}{_build_alternation(TITLES[gender])}\.? (?:{_TITLE}\.? )*+({_NAME}) {_NAME}"
    for gender in ("female", "male")
}
_ALTERNATIVES = "|".join(f"(?:{prefix})(?:{value})" for _, prefix, value in RULES)
IDENTIFIER = f"{START}(?:{_ALTERNATIVES}){END}"
# Cheap prefilter: every identifier contains at least one of these characters.
IDENTIFIER_HINT = "[0-9@:=]"
