SELECT * FROM flat_traces
