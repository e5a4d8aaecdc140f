, a AS (
    SELECT clinic_id, 'A' || trim(record_num) AS patient_id, id, name, breed, weight::DECIMAL(10,2) AS weight,
        species AS raw_species,
        CASE WHEN client_record_num IS NOT NULL THEN 'C' || trim(client_record_num) END AS client_id,
        CASE
            WHEN species IS NULL OR trim(species) = '' THEN 'Unknown'
            WHEN lower(trim(species)) IN ('canine', 'dog', 'dogs') THEN 'Canine'
            WHEN lower(trim(species)) IN ('feline', 'cat', 'cats') THEN 'Feline'
            WHEN lower(trim(species)) IN ('equine', 'horse', 'horses') THEN 'Equine'
            WHEN lower(trim(species)) IN ('avian', 'bird', 'birds') THEN 'Avian'
            WHEN lower(trim(species)) IN ('reptile', 'lizard', 'snake', 'turtle') THEN 'Reptile'
            WHEN lower(trim(species)) IN ('lagomorph', 'rabbit', 'bunny') THEN 'Lagomorph'
            WHEN lower(trim(species)) = 'ferret' THEN 'Mustelid'
            WHEN lower(trim(species)) IN ('rodent', 'hamster', 'guinea pig', 'mouse', 'rat') THEN 'Rodent'
            WHEN lower(trim(species)) IN ('bovine', 'cow', 'cattle') THEN 'Bovine'
            WHEN lower(trim(species)) IN ('porcine', 'pig', 'swine') THEN 'Porcine'
            ELSE array_to_string(list_transform(string_split(lower(trim(species)), ' '),
                                                lambda w: upper(w[1:1]) || w[2:]), ' ')
        END AS species
    FROM raw_animals WHERE record_num IS NOT NULL
)
SELECT clinic_id, patient_id, first(client_id ORDER BY id) AS client_id,
    coalesce(arg_max(name, id) FILTER (WHERE trim(name) <> ''), first(name ORDER BY id)) AS name,
    coalesce(arg_max(species, id) FILTER (WHERE trim(raw_species) <> ''), first(species ORDER BY id)) AS species,
    coalesce(arg_max(breed, id) FILTER (WHERE trim(breed) <> ''), first(breed ORDER BY id)) AS breed,
    coalesce(arg_max(weight, id) FILTER (WHERE weight IS NOT NULL), first(weight ORDER BY id)) AS weight
FROM a GROUP BY ALL
