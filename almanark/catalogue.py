"""Default indicators tracked by the warehouse, and their categories."""

# Maps each wide panel column, in order, to its source indicator code.
MEASURES = {
    "PIB": "NY.GDP.MKTP.CD",
    "PIB_par_habitant": "NY.GDP.PCAP.CD",
    "Croissance_PIB": "NY.GDP.MKTP.KD.ZG",
    "Population": "SP.POP.TOTL",
    "Esperance_vie": "SP.DYN.LE00.IN",
    "Chomage": "SL.UEM.TOTL.ZS",
    "Inflation": "FP.CPI.TOTL.ZG",
    "Acces_electricite": "EG.ELC.ACCS.ZS",
    "CO2_par_habitant": "EN.GHG.CO2.PC.CE.AR5",
    "Taux_natalite": "SP.DYN.CBRT.IN",
    "Scolarisation_secondaire": "SE.SEC.ENRR",
    "Scolarisation_superieur": "SE.TER.ENRR",
    "Achevement_primaire": "SE.PRM.CMPT.ZS",
    "Depense_de_sante": "SH.XPD.CHEX.GD.ZS",
    "Depense_publique_education": "SE.XPD.TOTL.GD.ZS",
    "Alphabetisation_adultes": "SE.ADT.LITR.ZS",
}

# Allowed indicator categories; UNCATEGORISED is the fallback for indicators missing from the lookup.
UNCATEGORISED = "non_classe"
CATEGORIES = (
    "economie",
    "demographie",
    "sante",
    "education",
    "environnement",
    UNCATEGORISED,
)

# The category lookup used when none is supplied: indicator codes by category.
DEFAULT_LOOKUP = {
    "economie": ("NY.GDP.MKTP.CD", "NY.GDP.PCAP.CD", "FP.CPI.TOTL.ZG"),
    "demographie": ("SP.POP.TOTL", "SP.DYN.CBRT.IN"),
    "sante": ("SP.DYN.LE00.IN", "SH.XPD.CHEX.GD.ZS"),
    "education": (
        "SE.ADT.LITR.ZS",
        "SE.SEC.ENRR",
        "SE.PRM.CMPT.ZS",
        "SE.XPD.TOTL.GD.ZS",
    ),
    "environnement": ("EG.ELC.ACCS.ZS", "EN.ATM.CO2E.PC"),
}

# Income levels in the country register, in ascending order.
INCOME_LEVELS = ("low", "lower_middle", "upper_middle", "high")
