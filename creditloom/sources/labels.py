"""Report display names for a source that only provides codes. The dashboard is in Spanish."""

# Spanish names of the US states, the District of Columbia and Puerto Rico, keyed by postal abbreviation.
STATE_NAMES = {
    "AK": "Alaska",
    "AL": "Alabama",
    "AR": "Arkansas",
    "AZ": "Arizona",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DC": "Distrito de Columbia",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawái",
    "IA": "Iowa",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Luisiana",
    "MA": "Massachusetts",
    "MD": "Maryland",
    "ME": "Maine",
    "MI": "Míchigan",
    "MN": "Minnesota",
    "MO": "Misuri",
    "MS": "Misisipi",
    "MT": "Montana",
    "NC": "Carolina del Norte",
    "ND": "Dakota del Norte",
    "NE": "Nebraska",
    "NH": "Nuevo Hampshire",
    "NJ": "Nueva Jersey",
    "NM": "Nuevo México",
    "NV": "Nevada",
    "NY": "Nueva York",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregón",
    "PA": "Pensilvania",
    "PR": "Puerto Rico",
    "RI": "Rhode Island",
    "SC": "Carolina del Sur",
    "SD": "Dakota del Sur",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VA": "Virginia",
    "VT": "Vermont",
    "WA": "Washington",
    "WI": "Wisconsin",
    "WV": "Virginia Occidental",
    "WY": "Wyoming",
}

# Spanish names of the housing types, keyed by home-ownership code.
HOUSING_NAMES = {
    "ANY": "Tipo indistinto",
    "MORTGAGE": "Con hipoteca",
    "OWN": "Propietario",
    "RENT": "En arriendo",
    "UNSPECIFIED": "Sin información",
}

DISPLAY_NAMES = {"state": STATE_NAMES, "home_ownership": HOUSING_NAMES}
