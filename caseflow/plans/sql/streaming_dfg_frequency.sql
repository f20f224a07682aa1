SELECT * FROM dfg_frequency
