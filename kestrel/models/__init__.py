"""Features and models: TF-IDF, classifiers, linear models, spectra and principal components."""
