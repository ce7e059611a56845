"""Lowercase word lists used by the labellers."""

# Common given names that are not also everyday words.
GIVEN_NAMES = """
    ahmed aisha alejandro alexander alice amanda andrew anna anthony antonio barbara brian camille carlos carmen
    charles charlotte christopher claire daniel david deborah dmitri elena elizabeth emily emma fatima francesca
    francisco françois george giovanni hannah hans helen hiroshi isabel ivan jacques james jane javier jean
    jennifer jessica john jorge joseph josé juan julia jürgen karen katharina kevin klaus laura linda lisa lucas
    lucía luis manuel margaret maria marie mary maría matthew michael michelle miguel mohammed monika nancy
    nathalie nicolas olga oliver olivia omar pablo patricia paul pedro peter philippe pierre priya rahul rebecca
    richard robert sabine sandra sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang yuki
""".split()

# Common family names.
FAMILY_NAMES = """
    anderson becker bernard chen davis doe dubois dupont durand fernandez fernández fischer garcia garcía gonzalez
    gonzález harris hernandez hoffmann ivanov jackson johnson jones khan kim kowalski kumar lefebvre lopez lópez
    martinez martínez meyer miller moore moreau müller nguyen patel perez pérez robinson rodriguez rodríguez rossi
    sanchez sato schmidt schneider silva singh smith suzuki tanaka taylor thompson wagner wang weber williams
    wilson zhang
""".split()

# Words that appear capitalised in the names of places, organisations and documents.
NON_PERSON_WORDS = """
    act airport avenue bank bay city college commons company corporation county department foundation hospital
    hotel inc institute island lake license ltd museum new park public river road saint san school street the
    university
""".split()

# Personal email providers.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo yandex".split()

# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = "abuse admin contact help info noreply no-reply postmaster sales support webmaster".split()

# Card number prefixes of the major card schemes.
CARD_PREFIXES = "34 36 37 4 51 52 53 54 55 6011 65".split()

# Codes of countries that use IBANs.
IBAN_COUNTRIES = (
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se".split()
)

# Access key prefixes of well-known services.
KEY_PREFIXES = "aiza akia asia gho_ ghp_ glpat- sk_live_ xoxb- xoxp-".split()

# Placeholder values used for secrets in documentation.
PLACEHOLDERS = (
    "changeme dummy example password placeholder redacted required secret your".split()
)

# Street suffixes.
STREET_TYPES = "ave avenue blvd boulevard court dr drive lane ln place rd road st street way".split()

# Context keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email mail write".split(),
    "ip": "address client host ip ipv6 server".split(),
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone".split(),
    "national_id": "security ssn taxpayer".split(),
    "iban": "account bank compte cuenta iban konto".split(),
    "secret": "apikey api_key bearer key passwd password pwd secret token".split(),
    "address": "address adresse deliver lives resides ship".split(),
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed".split(),
}

# Context keywords that typically precede a number or code that is not PII.
NEGATIVE_CONTEXT_KEYWORDS = "build checksum commit doi hash invoice isbn md5 order release serial sha sha256 sku version".split()
