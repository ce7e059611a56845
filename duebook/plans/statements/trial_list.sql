FROM (
    VALUES ('Quorvanth Airways', 1), ('Belmizar Rotors', 2), ('Ostrevyk Cargo', 6), ('Tazmurel Avionics', 8)
) targets (customer_name, company_no)
