"""Given names by script and gender, plus rules for detecting and generating other names."""

import unicodedata

# Common given names, used both for name detection and as the surrogate pool.
GIVEN_NAMES = {
    "latin/female": (
        "alice ana anna barbara camille carmen claire elena elizabeth emily emma hannah isabel jane jennifer julia "
        "katrin laura linda lucía maria marie maría mary monika olivia patricia sarah sofia sophie susan ursula"
    ).split(),
    "latin/male": (
        "ahmed andreas antonio bob carlos daniel david diego françois george hans jacques james javier john josé "
        "juan klaus louis luis michael miguel pablo paul pedro peter pierre richard robert stefan thomas william"
    ).split(),
    "cyrillic/female": "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    "cyrillic/male": "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    "greek/female": "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    "greek/male": "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Sr Sra Srta Señor Señora Herr Frau Mme Mlle Monsieur Madame".split()

# Self-introduction phrases that precede a name.
NAME_INTRO_PHRASES = (
    "my name is",
    "me llamo",
    "mi nombre es",
    "ich heiße",
    "mein Name ist",
    "je m'appelle",
    "меня зовут",
)

# Lowercase particles that join the parts of a full name.
SURNAME_PARTICLES = "al bin da de del den der di dos du la le ter van von".split()

# Consonants and vowels used to generate pronounceable words.
LETTERS_BY_SCRIPT = {
    "latin": ("bcdfghklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "greek": ("βγδζθκλμνπρτφχ", "αεηιο"),
}

# Name suffixes that indicate gender (female first, then male). Surrogates preserve them.
GENDERED_SUFFIXES = {
    "latin": "a ette ine ova ová eva ska dóttir o us ov ev ski son".split(),
    "cyrillic": "а я ова ева ина ая вна ов ев ин ий ой вич".split(),
    "greek": "α ά η ή ου ίδου ς ας ης ος ίδης".split(),
}

SCRIPT_AND_GENDER_BY_NAME = {
    name: script_gender
    for script_gender, names in GIVEN_NAMES.items()
    for name in names
}


def detect_script(word: str) -> str:
    """Return the script of the first letter, falling back to Latin if it is not in ``LETTERS_BY_SCRIPT``."""
    script = unicodedata.name(word[0], "").partition(" ")[0].lower()
    return script if script in LETTERS_BY_SCRIPT else "latin"


def get_gendered_suffix(name: str) -> str:
    """Return the longest gendered suffix that spans at most half of a lowercase name, or '' if there is none."""
    last_half = name[(len(name) + 1) // 2 :]
    return max(
        filter(last_half.endswith, GENDERED_SUFFIXES[detect_script(name)]),
        key=len,
        default="",
    )
