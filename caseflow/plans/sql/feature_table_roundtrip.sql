SELECT * FROM build_case_features
