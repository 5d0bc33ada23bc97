"""Clinical code lists the measures match against, as published with the measures.

Values are SNOMED CT codes (numeric strings) and Read codes (five characters).
They are kept in their published order; repeats in a list are harmless.
"""

# Findings that mark a woman as a smoker (smoking-status derivations).
SMOKER_FINDINGS = (
    '697956009', '56294008', '30310000', '110483000', 'ZV6D8', 'ZV4K0', 'ZRh4.', 'ZRh4.',
    'ZRBm2', 'ZRBm2', 'ZRao.', 'ZRaM.', 'ZG233', 'Eu171', 'Eu17.', 'E251z',
    'E2511', 'E2510', 'E251.', 'E023.', '9OOZ.', '9OOA.', '9OO9.', '9OO8.',
    '9OO7.', '9OO6.', '9OO5.', '9OO4.', '9OO3.', '9OO2.', '9OO1.', '9OO..',
    '9N4M.', '9N2k.', '9ko..', '9kc0.', '9kc..', '8I3M.', '8I39.', '8I2J.',
    '8I2I.', '8HTK.', '8HkQ.', '8HBM.', '8H7i.', '8CAL.', '8CAg.', '8BP3.',
    '8B3Y.', '8B3f.', '8B2B.', '745Hz', '745Hy', '745H4', '745H3', '745H2',
    '745H1', '745H0', '745H.', '67H6.', '67A3.', '38DH.', '13p6.', '13p5.',
    '13p4.', '13p3.', '13p2.', '13p1.', '13p0.', '13p..', '137Z.', '137Y.',
    '137X.', '137V.', '137R.', '137Q.', '137Q.', '137P.', '137P.', '137M.',
    '137J.', '137h.', '137H.', '137G.', '137f.', '137e.', '137d.', '137c.',
    '137C.', '137b.', '137a.', '1376.', '1375.', '1374.', '1373.', '1372.',
    'Z720', 'Z716', 'F17', 'XE0or', 'XE0oq', 'XaWNE', 'XaLQh', 'XaJX2',
    'XaItg', 'XaIIu', 'XagO3', 'Xaa26', 'Ub0pT', 'Ub0pJ', 'Eu17.', 'E251.',
    '137R.', '137M.', '137G.', '137C.', '449345000', '446172000', '365982000', '160616005',
    '394871007', '394873005', '169940006', '65568007', '365981007', '203191000000107', '77176002', '230065006',
    '59978006', '160605003', '230063004', '56771006', '160603005', '230060001', '160604004', '230062009',
    '56578002', '230059006', '428041000124106', '82302008', '160619003', '308438006', '266929003', '266920004',
    '160606002', '230064005',
)

# Findings that mark a woman as a non-smoker or ex-smoker.
NON_SMOKER_FINDINGS = (
    'E2513', '9km..', '137T.', '137S.', '137O.', '137N.', '137K.', '137j.',
    '137F.', '137B.', '137A.', '1379.', '1378.', '1377.', 'Xa1bv', 'Ub1na',
    '137K.', '9kn..', '13WK.', '137L.', '8392000', 'XE0oh', '137L.', '1371.',
    '908781000000104', '722499006', '266919005', '449368009', '8517006', '405746006', '360900008', '360918006',
    '160618006', '160621008', '281018007', '266928006', '266924008', '1092071000000105', '266922007', '1092111000000104',
    '266923002', '1092091000000109', '160620009', '492191000000103', '1092031000000108', '735128000', '48031000119106', '266921000',
    '1092131000000107', '266925009', '1092041000000104', '360890004', '360929005', '105541001', '105539002', '105540000',
    '53896009', '87739003', '786063001', '785889008',
)

# Finding for smoking status unknown.
SMOKING_UNKNOWN_FINDING = "266927001"

# Observation recorded for a non-smoker.
NON_SMOKER_OBSERVATION = "160625004"

# Observation codes for cigarettes smoked per day.
CIGARETTES_PER_DAY = ("230056004", ".137X", "137X.", "Ub1tI")

# Observation codes for a carbon monoxide reading.
CO_OBSERVATIONS = ("251900003", ".4I90", "4I90.", "X77Qd")

# Blood loss observation codes in the data-quality measures (one code is published
# as 11452009 here and as 111452009 in the haemorrhage rate; both lists are kept).
BLOOD_LOSS_DQ = (
    "47821001", "27214003", "1033591000000101", "1033571000000100", "23171006", "200025008", "11452009",
    "49177006", "724496000", "119891000119105", "785322012", "1216656013", "1218146019", "79691012",
    "494929013", "1230526013", "719051004", "3314819019", "3314820013", "494930015",
)

# Blood loss observation codes in the postpartum haemorrhage rate.
BLOOD_LOSS_RATE = (
    "47821001", "27214003", "1033591000000101", "1033571000000100", "23171006", "200025008", "111452009",
    "49177006", "724496000", "119891000119105", "785322012", "1216656013", "1218146019", "79691012",
    "494929013", "1230526013", "719051004", "3314819019", "3314820013", "494930015",
)

# Procedures and findings recorded as a critical haemorrhage incident.
HAEMORRHAGE_PROCEDURES = ("236886002", "305351004")
HAEMORRHAGE_FINDINGS = ("237235009", "33211000", "17263003", "429098002", "59282003", "274126009")

# Genital tract lesions that are third- or fourth-degree tears.
SEVERE_TEARS = ("10217006", "399031001")

# Labour induction methods.
INDUCTION_METHODS = (
    "177136006", "177135005", "408818004", "308037008", "177136006", "1105781000000106", "1105791000000108",
    "236971007", "288189000", "288190009", "288191008",
)

# Procedures that induce labour, for the induction measure: SNOMED CT, OPCS-4 and Read v2 codes.
INDUCTION_PROCEDURES = (
    "236958009", "31208007", "288191008", "288190009", "288189000", "1105791000000108", "1105781000000106", "177135005",
    "308037008", "177136006", "236971007", "237002008", "225245001", "177129005", "408818004", "236971007",
    "R14", "R14.1", "R141", "R14.2", "R142", "R14.8", "R148", "R14.9", "R149", "R15", "R15.1", "R151", "R15.8", "R158", "R15.9", "R159",
    "7F10.", "7F10y", "7F10z", "7F11.", "7F110", "7F111", "7F112", "7F113", "7F11y", "7F11z", "L160",
)

# Findings and observations of a smoker in the smoke-free measure, beside SMOKER_FINDINGS.
FURTHER_SMOKER_FINDINGS = ("F17.0", "F170", "F17.1", "F171", "F17.2", "F172", "Z71.6", "Z72.0", "134406006", "394872000", "449868002")
CIGARETTES_SMOKED = ("230056004", "401201003")

# Genital tract lesions recorded as an episiotomy.
EPISIOTOMY_LESIONS = (
    "236992007", "40219000", "26313002", "63407004", "15413009", "17860005", "25828002", "288194000", "85548006",
)

# Labour anaesthesia types that count as an intervention.
ANAESTHESIA_TYPES = ("16388003", "241717009", "50697003", "67716003", "231249005", "68248001")

# Findings and diagnoses that state a BMI band, with the band's place from the lowest: under 16.5, under 20,
# 20 to 24, 25 to 29, 30 or more, 40 or more.
BMI_BAND_CODES = {
    "427090001": 1,
    "310252000": 2,
    "412768003": 3,
    "162863004": 4,
    "162864005": 5,
    "408512008": 6,
}
