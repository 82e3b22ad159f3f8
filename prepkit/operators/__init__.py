"""DataFrame-to-DataFrame operators.

- ``cleaning``    missing values, de-duplication, sentinel encoding
- ``smoothing``   bin mean / median / boundary and regression smoothing
- ``scaling``     min-max, z-score and decimal scaling
- ``stats``       correlation, regression, contingency tables, chi-square
- ``relational``  cubes, histograms, distinct counts, shares, top-n
- ``ordering``    distributed positions and running sums in a sort order
- ``sampling``    exact hash-based samples and splits
- ``entropy_split``  cut points by recursive entropy splitting
- ``discretize``  ChiMerge, 3-4-5 rule and quantile cut points
- ``wavelet``     signal stacking and the multilevel Haar transform
- ``models``      PCA, k-means, decision tree
- ``joins``       checked broadcast joins
"""
