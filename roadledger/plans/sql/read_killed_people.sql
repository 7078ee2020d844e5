SELECT num_acc, id_usager, id_vehicule, catu, grav, sexe, an_nais FROM people WHERE grav = 2
