SELECT num_acc, id_usager, catu, grav, an, mois, dep, lum, atm FROM accidents JOIN people USING (num_acc)
