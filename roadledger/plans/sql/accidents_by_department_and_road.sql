SELECT dep, catr, count(*) AS nb FROM accidents JOIN locations USING (num_acc) GROUP BY dep, catr
