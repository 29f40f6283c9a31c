-- The label of each form of navigation, and the description of those that name no block.
SELECT * FROM (VALUES
    (1, 'Paso por Bloque', NULL),
    (2, 'Salto a Bloque', NULL),
    (3, 'Bucle Detectado', 'El sistema detuvo la ejecución por seguridad'),
    (4, 'Inicio de Caso', 'Apertura de caso/sesión'),
    (5, 'Inicio de Caso', 'Apertura de caso/sesión'),
    (6, 'Fin de Flujo', 'Cierre normal del procesamiento'),
    (7, 'Input Inválido (Fallback)', 'El usuario ingresó una opción no válida')
) AS forms (form, label, description)
