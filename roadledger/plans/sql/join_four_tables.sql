SELECT num_acc, v.id_vehicule, id_usager, p.id_vehicule AS usager_id_vehicule, dep, lum, catr, catv, grav
FROM accidents JOIN locations USING (num_acc) JOIN vehicles v USING (num_acc) JOIN people p USING (num_acc)
