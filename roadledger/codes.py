"""Named constants for the coded values used in the analyses. Results contain codes, not labels."""

NOT_SPECIFIED = -1

# grav: injury severity. The codes are not ordered by severity.
UNHARMED = 1
KILLED = 2
HOSPITALISED = 3
SLIGHTLY_INJURED = 4
SEVERITIES = (UNHARMED, KILLED, HOSPITALISED, SLIGHTLY_INJURED)

# catu: road user category.
DRIVER = 1
PASSENGER = 2
PEDESTRIAN = 3
OCCUPANTS = (DRIVER, PASSENGER)

# atm: weather.
NORMAL_WEATHER = 1
BAD_WEATHER = (2, 3, 4, 5, 6, 7, 8, 9)

# lum: lighting conditions.
NIGHT = (3, 4, 5)

# agg: outside a built-up area.
RURAL = 1

# col: collision type.
HEAD_ON = 1
REAR_END = (2, 4)
SIDE_IMPACT = 3
TWO_VEHICLE_COLLISIONS = (1, 2, 3)
MULTI_VEHICLE_COLLISIONS = (4, 5)

# catr: road category. Numbered roads have kilometre markers.
MOTORWAY = 1
NUMBERED_ROADS = (1, 2, 3)

# catv: vehicle category groups.
BICYCLES = (1, 80)
MOTORCYCLES = (2, 30, 31, 32, 33, 34)
HEAVY_VEHICLES = (13, 14, 15, 16, 17, 20, 21, 37, 38)
PERSONAL_TRANSPORTERS = (50, 60)

# obsm: the moving obstacle that a vehicle hit was a pedestrian.
HIT_PEDESTRIAN = 1

# secu1 to secu3: the person used no safety equipment.
NO_EQUIPMENT = 0

# op: the CDC operation (update or delete) that a revision applies to a person record.
UPDATE = "U"
WITHDRAW = "D"

# Display labels for selected codes in the published report, keyed by column.
LABELS = {
    "atm": {
        1: "normale",
        2: "pluie légère",
        3: "pluie forte",
        4: "neige",
        5: "brouillard",
        7: "éblouissement",
        9: "autre",
    },
    "catr": {3: "route nationale", 4: "route départementale"},
    "lum": {1: "plein jour", 3: "nuit éclairée"},
    "dep": {
        "13": "Bouches-du-Rhône",
        "75": "Paris",
        "83": "Var",
        "93": "Seine-Saint-Denis",
    },
}
