"""Lowercase English, German, French and Spanish word lists for the PII labelers."""

# Common given names.
GIVEN_NAMES = frozenset("""
    ahmed alejandro alexander alice amanda ana andrea andreas andrew anna anne anthony antoine antonio barbara
    brian camille carlos carmen catherine charles christian christine christopher claire claudia daniel david
    diego elena elizabeth emily emma eric fatima francisco françois george hannah hans helen isabel isabelle
    jacques james jane javier jean jennifer jessica john jorge josé joseph juan julia julie jürgen karen kevin
    klaus laura linda lisa louis lucia luis lukas manuel margaret maria maría marie mark martin mary matthew
    michael michel miguel mohammed monika nancy nathalie nicolas olivia pablo patricia paul pedro peter petra
    philippe pierre priya richard robert rosa sabine sandra sarah sofia sophie stefan steven susan thomas
    ursula wei william wolfgang
    """.split())

# Common family names.
FAMILY_NAMES = frozenset("""
    ali anderson bauer becker bernard brown chen clark davies davis díaz dubois dupont durand evans fernández
    fischer garcia garcía gómez gonzález harris hernández hoffmann jackson johnson jones khan kim koch kumar
    laurent lee lefebvre leroy lewis li lópez martin martínez meyer miller moore moreau müller nguyen patel pérez
    petit richter robinson rodriguez rodríguez roux ruiz sánchez schmidt schneider schulz simon singh smith
    taylor thompson torres wagner walker wang weber white williams wilson wright zhang
    """.split())

TITLES = frozenset(
    "dr frau herr madame mme monsieur mr mrs ms señor señora sr sra".split()
)

# Words that are often capitalised but are not personal names: they name things or start sentences.
COMMON_WORDS = frozenset("""
    a all and avenue bank city company das de der des die east el en et for foundation general gmbh in inc
    institute is it la las le les licence license los ltd new north of on public que road school software south
    states street that the this to un und united university version west with
    """.split())

TOP_LEVEL_DOMAINS = frozenset(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org pl ru se uk us".split()
)

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

IBAN_COUNTRIES = frozenset(
    "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()
)

# Context words indicating that the following number is not PII.
NON_PII_CUES = frozenset("""
    artikel bestellung build commande doi facture factura invoice isbn item model order page part pedido price
    rechnung ref release revision section serial sku ticket total tracking version versión
    """.split())
