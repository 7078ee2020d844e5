"""Table specs for the accident register: schemas in file order, keys, validation rules and partitioning."""

from roadledger.functions.calendar import hour_of
from roadledger.operators.cleaning import DerivedColumn, InRange, NotNull, TableSpec

NULL_KEY = "null_key"
_HAS_ACCIDENT_NUMBER = NotNull("num_acc", NULL_KEY)

ACCIDENTS = TableSpec(
    name="caract",
    columns={
        "num_acc": "string",  # accident number, the join key across tables
        "jour": "int",  # day
        "mois": "int",  # month
        "an": "int",  # year
        "hrmn": "string",  # local time, HH:MM
        "lum": "int",  # lighting conditions
        "dep": "string",  # department
        "com": "string",  # commune
        "agg": "int",  # outside or inside a built-up area
        "inter": "int",  # junction type
        "atm": "int",  # weather
        "col": "int",  # collision type
        "adr": "string",  # address
        "lat": "float",
        "lon": "float",
    },
    key=("num_acc",),
    rules=(
        _HAS_ACCIDENT_NUMBER,
        InRange("mois", 1, 12, "bad_month"),
        InRange("jour", 1, 31, "bad_day"),
    ),
    derived=(DerivedColumn("heure", "int", "hrmn", hour_of),),
    partition_by="mois",
)

LOCATIONS = TableSpec(
    name="lieux",
    columns={
        "num_acc": "string",
        "catr": "int",  # road category
        "voie": "string",  # road number or street name
        "v1": "string",  # numeric suffix of the road number
        "v2": "string",  # letter suffix of the road number
        "circ": "int",  # traffic regime
        "nbv": "int",  # number of lanes
        "vosp": "int",  # reserved lane
        "prof": "int",  # slope
        "pr": "string",  # kilometre marker
        "pr1": "string",  # metres past the marker
        "plan": "int",  # curvature
        "lartpc": "string",  # width of the median
        "larrout": "string",  # width of the road
        "surf": "int",  # surface condition
        "infra": "int",  # infrastructure, such as a bridge
        "situ": "int",  # position on the road
        "vma": "int",  # speed limit in km/h
    },
    key=("num_acc",),
    rules=(_HAS_ACCIDENT_NUMBER,),
)

VEHICLES = TableSpec(
    name="vehicules",
    columns={
        "num_acc": "string",
        "id_vehicule": "string",
        "num_veh": "string",  # label within the accident
        "senc": "int",  # direction of travel
        "catv": "int",  # vehicle category
        "obs": "int",  # fixed obstacle hit
        "obsm": "int",  # moving obstacle hit
        "choc": "int",  # point of impact
        "manv": "int",  # manoeuvre
        "motor": "int",  # engine type
        "occutc": "int",  # occupants, for public transport
    },
    key=("num_acc", "id_vehicule"),
    rules=(_HAS_ACCIDENT_NUMBER,),
)

PEOPLE = TableSpec(
    name="usagers",
    columns={
        "num_acc": "string",
        "id_usager": "string",
        "id_vehicule": "string",  # the person's vehicle, or the one that hit a pedestrian
        "num_veh": "string",
        "place": "int",  # seat
        "catu": "int",  # road user category
        "grav": "int",  # injury severity
        "sexe": "int",
        "an_nais": "int",  # year of birth
        "trajet": "int",  # purpose of the trip
        "secu1": "int",  # up to three pieces of safety equipment
        "secu2": "int",
        "secu3": "int",
        "locp": "int",  # pedestrian location
        "actp": "string",  # pedestrian action
        "etatp": "int",  # whether the pedestrian was accompanied
    },
    key=("num_acc", "id_usager"),
    rules=(_HAS_ACCIDENT_NUMBER, InRange("grav", 1, 4, "bad_severity")),
    partition_by="grav",
)

REGISTER_TABLES = (ACCIDENTS, LOCATIONS, VEHICLES, PEOPLE)

# The code column that represents each table's rows in a combined listing of all four tables.
MAIN_CODES = {ACCIDENTS: "atm", LOCATIONS: "catr", VEHICLES: "catv", PEOPLE: "grav"}

# Change feed for person records. A redelivered message has the same revision ID and payload.
REVISIONS = TableSpec(
    name="usagers_revisions",
    columns={
        "revision_id": "bigint",
        "revised_at": "timestamp_ntz",
        "op": "string",
        **PEOPLE.columns,
    },
    key=("revision_id",),
)

DEPARTMENTS = TableSpec(
    name="departements",
    columns={"dep": "string", "region": "string", "population": "bigint"},
    key=("dep",),
)
