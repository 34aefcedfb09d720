"""Training-corpus operators: packing, archives, filters, scoring, decontamination and token files."""
