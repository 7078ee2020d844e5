SELECT num_acc, dep, com, lum, atm, catr, voie, surf, vma FROM accidents JOIN locations USING (num_acc)
