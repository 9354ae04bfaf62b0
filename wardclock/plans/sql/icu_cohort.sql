-- Adult stays of at least eight hours.
-- uses: described_stays
SELECT * FROM described_stays WHERE iculos >= 8 AND age BETWEEN 18 AND 89
