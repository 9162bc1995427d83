"""Catalog descriptions for the published relations and columns."""

RELATIONS = {
    "raw_data": "One stored version of an observation, as the service sent it.",
    "categories_indicateurs": "One line of the hand-kept lookup that gives indicators a category.",
    "stg_indicateurs": "The newest version of one country, year and indicator; its value may be null.",
    "int_indicateurs": "One country and year, with the current value of each catalogue indicator.",
    "dim_annee": "One year that has observations.",
    "dim_pays": "One country or aggregate that has observations.",
    "dim_indicateur": "One observed indicator with a category; repeated if the lookup repeats it.",
    "fact_valeurs": "The current, non-null value of one country, year and indicator.",
    "fct_indicateurs_ml": "The features of one country and year from 2000 to 2023 that has a GDP per capita.",
}

# A column has the same meaning in every relation that contains it.
COLUMNS = {
    "row_hash": "Hex SHA-256 of the record's canonical JSON text.",
    "indicator": "Code and name of the indicator, as received.",
    "country": "Name of the country, as received.",
    "date": "The period as received; a year if it has four digits.",
    "value": "The measure as received; null if withdrawn or not a number.",
    "obs_status": "The service's mark for estimates and provisional values.",
    "inserted_at": "Time of the load that stored the row.",
    "payload": "The record's whole canonical JSON text; null in adopted history.",
    "pays_code": "Code of the country or aggregate, exactly as received.",
    "countryiso3code": "Code of the country or aggregate, exactly as received.",
    "pays_nom": "Name of the country in the row's observations; the greatest if they differ.",
    "country_name": "One of the names that the country has in the current panel.",
    "region": "Region from the country register; null until the dimension is enriched.",
    "income_level": "Income level from the country register; null until the dimension is enriched.",
    "annee": "Calendar year that the values are for.",
    "indicateur_code": "The service's code of the indicator.",
    "indicator_code": "The service's code of the indicator.",
    "indicateur_nom": "Name of the indicator in the newest version.",
    "indicator_name": "One of the names that the indicator has in the current panel.",
    "categorie": "Subject of the indicator; in the dimension, non_classe if the lookup gives none.",
    "valeur": "Current value, in the indicator's own unit.",
    "pays_id": "Key of the country: hex MD5 of its code.",
    "annee_id": "Key of the year: hex MD5 of the year as text.",
    "indicateur_id": "Key of the indicator: hex MD5 of its code.",
    "PIB": "Gross domestic product, in current US dollars.",
    "PIB_par_habitant": "GDP per capita, in current US dollars.",
    "Croissance_PIB": "Yearly growth of real GDP, in percent.",
    "Population": "Number of inhabitants.",
    "Esperance_vie": "Life expectancy at birth, in years.",
    "Chomage": "Unemployment, in percent of the labour force.",
    "Inflation": "Yearly rise of consumer prices, in percent.",
    "Acces_electricite": "People with access to electricity, in percent.",
    "CO2_par_habitant": "Carbon dioxide emitted per capita, in tonnes.",
    "Taux_natalite": "Births per 1,000 inhabitants.",
    "Scolarisation_secondaire": "Gross enrolment in secondary education, in percent.",
    "Scolarisation_superieur": "Gross enrolment in tertiary education, in percent.",
    "Achevement_primaire": "Children who complete primary school, in percent of their age group.",
    "Depense_de_sante": "Current spending on health, in percent of GDP.",
    "Depense_publique_education": "Public spending on education, in percent of GDP.",
    "Alphabetisation_adultes": "Adults who can read and write, in percent.",
    "part_sante_pib": "Spending on health as a fraction of GDP.",
    "part_education_pib": "Public spending on education as a fraction of GDP.",
    "PIB_par_habitant_n1": "GDP per capita in the country's previous year with a row, from 2000 on.",
    "croissance_pib_hab_pct": "Change of GDP per capita from that previous year, in percent.",
}
